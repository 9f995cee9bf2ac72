"""Declarative definitions of the seven standard summaries of the fact table.

Every measure derives from a few *totals*: partial aggregates that can be merged in any order.
This allows map-side aggregation, which mitigates key skew; rolling up coarse summaries from
finer-grained ones; and incrementally merging a micro-batch's totals into stored totals.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions import money
from tillroll.functions.rows import (
    build_asc_sort_keys,
    build_composite_sort_key,
    build_struct,
)
from tillroll.schema import FACT_SCHEMA, TRANSACTION_ID
from tillroll.sources.scratch import stage

# The aggregate function used to merge each totals column.
_TOTAL_AGGREGATORS = {
    "sale_count": F.sum,
    "transactions": F.sum,
    "units": F.sum,
    "cents": F.sum,
    "price_sum": F.sum,
    "outsize_sum": F.sum,
    "first_date": F.min,
    "last_date": F.max,
}
TOTAL_COLUMNS = tuple(_TOTAL_AGGREGATORS)
ADDITIVE_TOTALS = tuple(
    name for name, agg_func in _TOTAL_AGGREGATORS.items() if agg_func is F.sum
)


def with_totals(sales_df: DataFrame) -> DataFrame:
    """Add the totals columns to enriched sales, treating each sale as a single-row group."""
    return sales_df.withColumns(
        {
            "sale_count": lit(1).cast("bigint"),
            "transactions": isnotnull(TRANSACTION_ID).cast("bigint"),
            "units": col("quantity").cast("bigint"),
            "cents": money.to_cents(col("total_amount")),
            "price_sum": money.to_decimal_price(col("unit_price")),
            "outsize_sum": money.to_overflow_cents(col("unit_price")),
            "first_date": col("transaction_date"),
            "last_date": col("transaction_date"),
        }
    )


def negate_totals(totals_df: DataFrame, where: Column) -> DataFrame:
    """Make the chosen rows subtract their sums when rolled up. Dates cannot be subtracted."""
    # Multiplying by -1 would reduce the scale of the highest-precision decimals.
    signed_cols = {
        name: when(where, -col(name)).otherwise(col(name)) for name in ADDITIVE_TOTALS
    }
    return totals_df.withColumns(signed_cols)


def roll_up(
    totals_df: DataFrame, *keys: str | Column, also: Iterable[Column] = ()
) -> DataFrame:
    """Aggregate totals by `keys`, keeping groups with null keys. Spark prunes unused totals.

    `also` holds extra aggregates to compute over the same groups.
    """
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _TOTAL_AGGREGATORS.items()
    )
    return totals_df.groupBy(*keys).agg(*agg_exprs, *also)


def aggregate_totals(sales_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate enriched sales into totals grouped by `keys`."""
    return roll_up(with_totals(sales_df), *keys)


class Measure(Enum):
    """A summary metric. Only `TRANSACTIONS` excludes sales with a null transaction ID."""

    SALES = auto()
    TRANSACTIONS = auto()
    UNITS = auto()
    REVENUE = auto()
    AVERAGE_VALUE = auto()
    AVERAGE_PRICE = auto()
    FIRST_DATE = auto()
    LAST_DATE = auto()

    @property
    def data_type(self) -> str:
        """The Spark SQL type of the measure's output column."""
        match self:
            case Measure.SALES | Measure.TRANSACTIONS | Measure.UNITS:
                return "bigint"
            case Measure.FIRST_DATE | Measure.LAST_DATE:
                return "date"
            case _:
                return "double"

    def column(self) -> Column:
        """Return the measure as an expression over totals. Averages are not quantity-weighted."""
        match self:
            case Measure.SALES:
                return zeroifnull("sale_count")
            case Measure.REVENUE:
                return money.to_dollars(col("cents"))
            case Measure.AVERAGE_VALUE:
                return money.mean_amount(col("cents"), col("sale_count"))
            case Measure.AVERAGE_PRICE:
                return money.mean_price(
                    *map(col, ("price_sum", "sale_count", "outsize_sum"))
                )
            case _:
                return col(self.name.lower())


@dataclass(frozen=True)
class Summary:
    """A summary table definition: grouping keys, named measures and an optional sort measure."""

    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, Measure]
    ranked_by: Measure | None = Measure.REVENUE

    @property
    def schema(self) -> str:
        """The output schema as a DDL string."""
        key_fields = [
            f"{key} {FACT_SCHEMA[key].dataType.simpleString()}" for key in self.keys
        ]
        measure_fields = [
            f"{name} {measure.data_type}" for name, measure in self.measures.items()
        ]
        return ", ".join(key_fields + measure_fields)

    @property
    def shows_dates(self) -> bool:
        """Whether the summary has a first or last date, which a retraction invalidates."""
        return not {Measure.FIRST_DATE, Measure.LAST_DATE}.isdisjoint(
            self.measures.values()
        )

    def of(self, sales_df: DataFrame) -> DataFrame:
        """Compute this summary from enriched sales, sorted in output order."""
        return self.unordered(sales_df).orderBy(*self.order())

    def unordered(self, sales_df: DataFrame) -> DataFrame:
        """Compute this summary from enriched sales without the cost of a sort."""
        return self.from_totals(with_totals(sales_df))

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        """Compute this summary, unsorted, from totals at the same or a finer grain."""
        return roll_up(totals_df, *self.keys).select(
            *self.keys, *self.measure_columns()
        )

    def measure_columns(self) -> list[Column]:
        """Return the measures as aliased expressions over the totals columns."""
        return [measure.column().alias(name) for name, measure in self.measures.items()]

    def order(self) -> list[Column]:
        """Return the output sort order: `ranked_by` descending if set, then the grouping keys."""
        if self.ranked_by is None:
            return [asc_nulls_first(key) for key in self.keys]
        return [desc(self.column_of(self.ranked_by)), *build_asc_sort_keys(self.keys)]

    def column_of(self, measure: Measure) -> str:
        """Return the output column name for `measure`."""
        return {value: name for name, value in self.measures.items()}[measure]


SALES_BY_CATEGORY = Summary(
    name="sales_by_category",
    keys=("category",),
    measures={
        "total_transactions": Measure.TRANSACTIONS,
        "total_units_sold": Measure.UNITS,
        "total_revenue": Measure.REVENUE,
        "avg_transaction_value": Measure.AVERAGE_VALUE,
        "avg_unit_price": Measure.AVERAGE_PRICE,
    },
)
SALES_BY_REGION = Summary(
    name="sales_by_region",
    keys=("region",),
    measures={
        "total_transactions": Measure.TRANSACTIONS,
        "total_units_sold": Measure.UNITS,
        "total_revenue": Measure.REVENUE,
        "avg_transaction_value": Measure.AVERAGE_VALUE,
    },
)
SALES_BY_PAYMENT = Summary(
    name="sales_by_payment",
    keys=("payment_method",),
    measures={
        "total_transactions": Measure.TRANSACTIONS,
        "total_revenue": Measure.REVENUE,
        "avg_transaction_value": Measure.AVERAGE_VALUE,
    },
    ranked_by=Measure.TRANSACTIONS,
)
DAILY_SALES = Summary(
    name="daily_sales",
    keys=("transaction_date", "day_name"),
    measures={
        "total_transactions": Measure.TRANSACTIONS,
        "total_units_sold": Measure.UNITS,
        "daily_revenue": Measure.REVENUE,
        "avg_transaction_value": Measure.AVERAGE_VALUE,
    },
    ranked_by=None,
)
CUSTOMER_SUMMARY = Summary(
    name="customer_summary",
    keys=("customer_id",),
    measures={
        "total_purchases": Measure.TRANSACTIONS,
        "total_items_bought": Measure.UNITS,
        "total_spent": Measure.REVENUE,
        "avg_purchase_value": Measure.AVERAGE_VALUE,
        "first_purchase": Measure.FIRST_DATE,
        "last_purchase": Measure.LAST_DATE,
    },
)
PRODUCT_PERFORMANCE = Summary(
    name="product_performance",
    keys=("product_id", "product_name", "category"),
    measures={
        "times_purchased": Measure.TRANSACTIONS,
        "total_units_sold": Measure.UNITS,
        "total_revenue": Measure.REVENUE,
        "avg_selling_price": Measure.AVERAGE_PRICE,
    },
)
STORE_PERFORMANCE = Summary(
    name="store_performance",
    keys=("store_id", "region"),
    measures={
        "total_transactions": Measure.TRANSACTIONS,
        "total_revenue": Measure.REVENUE,
        "avg_transaction_value": Measure.AVERAGE_VALUE,
    },
)

# A global aggregate returns one row even for empty input. It is reported but not published.
OVERALL_STATS = Summary(
    name="overall_stats",
    keys=(),
    measures={
        "total_transactions": Measure.SALES,
        "total_revenue": Measure.REVENUE,
        "avg_transaction_value": Measure.AVERAGE_VALUE,
    },
)

SUMMARIES = (
    SALES_BY_CATEGORY,
    SALES_BY_REGION,
    SALES_BY_PAYMENT,
    DAILY_SALES,
    CUSTOMER_SUMMARY,
    PRODUCT_PERFORMANCE,
    STORE_PERFORMANCE,
)


def get_summaries_by_name(names: Iterable[str]) -> tuple[Summary, ...]:
    """Look up standard summaries by name, ignoring duplicate names."""
    summaries_by_name = {summary.name: summary for summary in SUMMARIES}
    requested = dict.fromkeys(names)
    if unknown := sorted(requested.keys() - summaries_by_name.keys()):
        raise ValueError(
            f"Unknown summaries {unknown}; choose from {list(summaries_by_name)}"
        )
    return tuple(summaries_by_name[name] for name in requested)


def compute_shared_totals(
    fact_df: DataFrame, summaries: Sequence[Summary]
) -> dict[str, DataFrame]:
    """Return the source totals for each summary of a stored fact table, keyed by summary name.

    A summary whose keys are a subset of another's reuses that summary's totals: categories roll
    up from products, and regions from stores. The others each scan only the columns they need,
    which is cheaper than expanding every row with grouping sets.
    """

    def get_finest_grain(summary: Summary) -> tuple[str, ...]:
        key_supersets = (
            other.keys for other in summaries if set(summary.keys) <= set(other.keys)
        )
        return max(key_supersets, key=len)

    grain_by_name = {summary.name: get_finest_grain(summary) for summary in summaries}
    shared_grains = [
        keys for keys, count in Counter(grain_by_name.values()).items() if count > 1
    ]
    per_sale_df = with_totals(fact_df)
    staged_dfs = run_concurrently(
        per_sale_df.sparkSession,
        shared_grains,
        lambda keys: stage(roll_up(per_sale_df, *keys)),
    )
    totals_by_grain = dict(zip(shared_grains, staged_dfs))
    return {
        name: totals_by_grain.get(keys, per_sale_df)
        for name, keys in grain_by_name.items()
    }


def summarize(fact_df: DataFrame, summaries: Sequence[Summary]) -> dict[str, DataFrame]:
    """Return unsorted summaries of a stored fact table by name, using `compute_shared_totals`."""
    totals_by_name = compute_shared_totals(fact_df, summaries)

    def build_summary_table(summary: Summary) -> DataFrame:
        totals_df = totals_by_name[summary.name]
        if totals_df.columns == [*summary.keys, *TOTAL_COLUMNS]:
            # Avoid a redundant shuffle: Spark cannot tell that staged totals are already grouped.
            return totals_df.select(*summary.keys, *summary.measure_columns())
        return summary.from_totals(totals_df)

    return {summary.name: build_summary_table(summary) for summary in summaries}


def find_key_conflicts(sales_df: DataFrame) -> DataFrame:
    """Find product and store IDs that appear in multiple rows of their summary.

    This happens when an ID has inconsistent names, categories or regions. The main variant is
    the one with the highest revenue.
    """
    product_keys = PRODUCT_PERFORMANCE.keys
    store_keys = STORE_PERFORMANCE.keys
    grouped = sales_df.groupingSets(
        [product_keys, store_keys], *product_keys, *store_keys
    )
    variants_df = grouped.agg(money.sum_cents().alias("cents")).select(
        when(isnotnull("product_id"), "product").otherwise("store").alias("kind"),
        coalesce("product_id", "store_id").alias("entity_id"),
        coalesce("product_name", "region").alias("label"),
        "category",
        "cents",
    )
    sort_key = build_struct(
        revenue=-col("cents"), tie=build_composite_sort_key(["label", "category"])
    )
    main_variant = min_by(struct("label", "category"), sort_key)
    return (
        variants_df.filter(isnotnull("entity_id"))
        .groupBy("kind", "entity_id")
        .agg(
            F.count("*").alias("variants"),
            main_variant["label"].alias("main_label"),
            main_variant["category"].alias("main_category"),
            money.to_dollars(F.max("cents")).alias("main_revenue"),
            money.to_dollars(F.sum("cents") - F.max("cents")).alias("other_revenue"),
        )
        .filter(col("variants") > 1)
    )
