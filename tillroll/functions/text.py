"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    upper,
)


def capitalize_first(text: Column) -> Column:
    """Uppercase the first character and, unlike `initcap`, leave the rest unchanged."""
    return concat(upper(substring(text, 1, 1)), substr(text, lit(2)))


def words(text: Column) -> Column:
    """Extract the distinct lowercase alphanumeric tokens from `text`."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))
