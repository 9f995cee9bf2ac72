"""Exact money arithmetic.

Tables store dollars as doubles, but floating-point sums depend on how rows are partitioned. Sums
therefore use whole cents in a decimal type, which accumulates no rounding error and, unlike bigint,
does not overflow over trillions of rows. A double is interpreted as its shortest decimal
representation: 1.005 means exactly $1.005, although the nearest binary value is slightly less.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_number,
    format_string,
    lit,
    nullif,
    raise_error,
    rint,
    try_divide,
    when,
    zeroifnull,
)

CENTS_TYPE = "decimal(38,0)"

# Up to 15 digits, a double represents every integer exactly and round-trips every decimal.
_EXACT_DOUBLE_LIMIT = 1e15

# Exact means need a decimal scale of 6, which leaves room for sums of up to 10^30 dollars.
MAX_AMOUNT = 1e27


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply a non-negative quantity and unit price, then round half-up to cents.

    Prices with up to six decimal places are multiplied as whole micro-dollars, several times faster
    than decimal arithmetic. Other prices fall back to the highest-scale decimal type that fits.
    """
    micros = rint(unit_price * 1e6)
    use_fast_path = (micros / 1e6 == unit_price) & (
        micros * quantity < _EXACT_DOUBLE_LIMIT
    )
    decimal_totals = [
        F.round(quantity * unit_price.try_cast(decimal_type), 2).cast("double")
        for decimal_type in ("decimal(27,20)", "decimal(27,10)")
    ]
    return when(use_fast_path, floor((micros * quantity + 5e3) / 1e4) / 100).otherwise(
        coalesce(*decimal_totals, quantity * unit_price)
    )


def to_cents(amount: Column) -> Column:
    """Convert a dollar amount, already rounded to two decimal places, to whole cents."""
    scaled = rint(amount * 100)
    return when(
        F.abs(scaled) < _EXACT_DOUBLE_LIMIT, scaled.cast("bigint").cast(CENTS_TYPE)
    ).otherwise((amount.cast("decimal(38,2)") * 100).cast(CENTS_TYPE))


def sum_cents(column: str = "total_amount") -> Column:
    """Return an aggregate expression for the exact sum of a dollar column, in cents."""
    return F.sum(to_cents(col(column)))


def to_dollars(cents: Column) -> Column:
    """Convert whole cents to dollars as the nearest double."""
    return (cents.cast(CENTS_TYPE) * lit("0.01").cast("decimal(2,2)")).cast("double")


def to_decimal_price(unit_price: Column) -> Column:
    """Cast a price to decimal, keeping fractional cents; return 0 if it is too large to have any."""
    return (
        when(unit_price >= _EXACT_DOUBLE_LIMIT, 0)
        .otherwise(unit_price)
        .cast("decimal(38,18)")
    )


def to_overflow_cents(unit_price: Column) -> Column:
    """Convert prices too large for `to_decimal_price` to cents; others become null (free to sum)."""
    return when(unit_price >= _EXACT_DOUBLE_LIMIT, to_cents(unit_price))


def validate_amount(amount: Column) -> Column:
    """Return `amount` unchanged, failing the query if it is too large to sum exactly."""
    error_message = format_string(
        "An amount of %s dollars is too large to be summed exactly", amount
    )
    return when(amount > MAX_AMOUNT, raise_error(error_message)).otherwise(amount)


def mean_amount(cents: Column, count: Column) -> Column:
    """Return non-negative `cents / count` in dollars, rounded half-up to cents; null if count is 0."""
    return to_dollars(divide_cents_half_up(cents, count))


def divide_cents_half_up(cents: Column, count: Column) -> Column:
    """Divide non-negative `cents` by `count`, rounding half-up to whole cents; null if count is 0.

    Decimal division already rounds the quotient, and double rounding can be off by a cent in large
    groups. Subtracting the remainder first makes the division exact.
    """
    divisor = nullif(count * 2, lit(0))
    dividend = cents * 2 + count
    return ((dividend - dividend % divisor) / divisor).cast(CENTS_TYPE)


def mean_price(
    price_sum: Column, count: Column, overflow_cents: Column | None = None
) -> Column:
    """Compute the mean price from summed decimal prices and overflow cents, rounded half-up to cents."""
    # Rounding boundaries are multiples of 0.001 dollars, so truncating to three places is safe.
    cents = floor(price_sum, lit(3)) * 100
    return mean_amount(
        cents if overflow_cents is None else cents + zeroifnull(overflow_cents), count
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if `denominator` is null or 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def dollar_text(amount: Column) -> Column:
    """Format an amount like `$1,234.50`, regardless of locale."""
    return concat(lit("$"), format_number(amount, 2))
