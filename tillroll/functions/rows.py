"""Column expressions for sort keys and structs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    isnull,
    lit,
    struct,
)


def build_asc_sort_keys(columns: Iterable[str]) -> list[Column]:
    """Build ascending, nulls-last sort keys for `columns`, the project's standard tie-breaker."""
    return [asc_nulls_last(name) for name in columns]


def build_composite_sort_key(columns: Iterable[str]) -> Column:
    """Build a struct that sorts like `build_asc_sort_keys`, for use in `min` and `min_by`."""
    return struct(*(field for name in columns for field in (isnull(name), col(name))))


def build_struct(**fields: object) -> Column:
    """Build a struct from the given fields, each a column or a literal."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode `structs` into one row per struct and one column per field."""
    return inline(array(*structs))
