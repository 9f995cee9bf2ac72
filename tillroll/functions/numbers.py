"""Strict numeric parsing and bucketing into labeled ranges.

Spark's casts also accept strings such as `1.5d`, `0x1p3` and `inf`. In a point-of-sale export these
are typos, so strings are validated against a regex before casting.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

# Regex patterns for the padding allowed around a number.
NO_PADDING = ""
SPACE_PADDING = " *+"
WHITESPACE_PADDING = r"\s*+"

_INTEGER_PATTERN = r"[+-]?\d++"
_FLOAT_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity"


def parse_int(text: Column, padding: str = NO_PADDING) -> Column:
    """Parse an optionally signed 32-bit integer, returning null if invalid or out of range."""
    return _parse(text, _INTEGER_PATTERN, padding, "int")


def parse_double(text: Column, padding: str = NO_PADDING) -> Column:
    """Parse decimal or scientific notation, `NaN`, `Infinity` or `-Infinity`; null if invalid."""
    return _parse(text, _FLOAT_PATTERN, padding, "double")


def _parse(text: Column, pattern: str, padding: str, data_type: str) -> Column:
    return when(
        text.rlike(rf"\A{padding}(?:{pattern}){padding}\z"), text.try_cast(data_type)
    )


@dataclass(frozen=True)
class Bands:
    """Labeled, contiguous numeric ranges with inclusive lower and exclusive upper bounds."""

    labels: tuple[str, ...]
    bounds: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("Bands need one label more than they have bounds")
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("The bounds of bands must ascend")

    def label(self, value: Column) -> Column:
        """Return the label of the band containing `value`, or null for null input."""
        label_expr = when(value.isNull(), None)
        for label, upper_bound in zip(self.labels, self.bounds):
            label_expr = label_expr.when(value < upper_bound, label)
        return label_expr.otherwise(self.labels[-1])
