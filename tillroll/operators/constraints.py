"""Key and type constraints for the serving tables, and validation against them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    split,
    when,
)

from tillroll.operators.joins import union_all
from tillroll.operators.ranking import mark_first
from tillroll.operators.summaries import SUMMARIES, Measure, Summary, summarize
from tillroll.schema import TRANSACTION_ID
from tillroll.sources.lake import FACT_NAME
from tillroll.sources.scratch import stage

# Maximum length, in characters, of each string column across all serving tables.
MAX_LENGTHS = {
    "transaction_id": 50,
    "customer_id": 50,
    "product_id": 50,
    "product_name": 255,
    "category": 100,
    "store_id": 50,
    "region": 50,
    "payment_method": 50,
}

# Decimal type of each monetary column across all serving tables.
MONEY_TYPES = {
    "unit_price": "decimal(10,2)",
    "total_amount": "decimal(12,2)",
    "total_revenue": "decimal(15,2)",
    "daily_revenue": "decimal(15,2)",
    "total_spent": "decimal(15,2)",
    "avg_transaction_value": "decimal(10,2)",
    "avg_unit_price": "decimal(10,2)",
    "avg_purchase_value": "decimal(10,2)",
    "avg_selling_price": "decimal(10,2)",
}


@dataclass(frozen=True)
class ServingTable:
    """An analyst-facing table, loaded from a summary or, if there is none, the fact table."""

    name: str
    summary: Summary | None = None

    @property
    def output(self) -> str:
        """The name of the lake output that populates the table."""
        return self.summary.name if self.summary else FACT_NAME

    @property
    def key(self) -> str:
        """The primary key."""
        return self.summary.keys[0] if self.summary else TRANSACTION_ID

    @property
    def key_may_repeat(self) -> bool:
        """Whether the output's grain is finer than the primary key. If not, the key is unique."""
        return self.summary is not None and len(self.summary.keys) > 1

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that must not be null."""
        return (self.key,) if self.summary else (self.key, "customer_id", "product_id")

    @property
    def revenue(self) -> str:
        """The column that sums to total revenue."""
        return (
            self.summary.column_of(Measure.REVENUE) if self.summary else "total_amount"
        )

    @property
    def stamp(self) -> str:
        """The load timestamp column."""
        return "updated_at" if self.summary else "created_at"


FACT_TABLE = ServingTable("sales_transactions")
SERVING_TABLES = (
    FACT_TABLE,
    *(ServingTable(f"agg_{summary.name}", summary) for summary in SUMMARIES),
)


def conform(
    df: DataFrame, table: ServingTable, loaded_at: datetime | None = None
) -> DataFrame:
    """Cast monetary columns to their declared decimal types and add the load timestamp.

    `loaded_at` defaults to the query time. Amounts that overflow their type become null. No rows
    are dropped and no strings are truncated.
    """
    casts = {
        name: _cast_to_declared_type(name) for name in df.columns if name in MONEY_TYPES
    }
    load_timestamp = current_timestamp() if loaded_at is None else lit(loaded_at)
    return df.withColumns({**casts, table.stamp: load_timestamp})


def count_violations(df: DataFrame, table: ServingTable) -> DataFrame:
    """Count failing rows per check and column, omitting checks with no violations."""
    unique_rule = f"unique:{table.key}"
    # Treat every non-null key as a potential duplicate. Keys that occur once are filtered below.
    rules = _build_row_checks(df, table) | {unique_rule: isnotnull(table.key)}
    failed_rule = explode(array(*(when(fails, rule) for rule, fails in rules.items())))
    candidates = df.select(table.key, failed_rule.alias("rule")).dropna(subset="rule")
    key = when(col("rule") == unique_rule, col(table.key)).alias("key")
    failures = (
        candidates.groupBy("rule", key)
        .count()
        .filter(isnull("key") | (col("count") > 1))
    )
    rule_parts = split("rule", ":")
    return failures.groupBy(
        lit(table.name).alias("table_name"),
        rule_parts[0].alias("check_name"),
        rule_parts[1].alias("column_name"),
    ).agg(F.sum("count").alias("bad_rows"))


def count_all_violations(sales: DataFrame) -> DataFrame:
    """Run `count_violations` for all eight serving tables derived from enriched sales."""
    sales = stage(sales)
    outputs = {FACT_NAME: sales} | summarize(sales, SUMMARIES)
    return union_all(
        count_violations(outputs[table.output], table) for table in SERVING_TABLES
    )


def with_rejection_reason(df: DataFrame, table: ServingTable) -> DataFrame:
    """Add a rejection `reason`, such as `max_length:product_name`, or null for loadable rows.

    If otherwise valid rows share a primary key, only the first in published order is accepted.
    """
    failures = (
        when(fails, rule) for rule, fails in _build_row_checks(df, table).items()
    )
    checked = df.withColumn("reason", coalesce(*failures))
    if not table.key_may_repeat:
        return checked
    valid_first = [isnotnull("reason"), *table.summary.order()]
    duplicate_reason = when(~col("is_first"), f"unique:{table.key}")
    flagged = mark_first(checked, [table.key], valid_first)
    return flagged.withColumn("reason", coalesce("reason", duplicate_reason)).drop(
        "is_first"
    )


def _cast_to_declared_type(name: str) -> Column:
    return col(name).try_cast(MONEY_TYPES[name])


def _build_row_checks(df: DataFrame, table: ServingTable) -> dict[str, Column]:
    """Map each `<check>:<column>` rule to its row-level failure condition."""
    checks = {f"not_null:{name}": isnull(name) for name in table.required}
    for name in df.columns:
        if name in MAX_LENGTHS:
            checks[f"max_length:{name}"] = length(name) > MAX_LENGTHS[name]
        if name in MONEY_TYPES:
            checks[f"max_value:{name}"] = (
                isnotnull(name) & _cast_to_declared_type(name).isNull()
            )
    return checks
