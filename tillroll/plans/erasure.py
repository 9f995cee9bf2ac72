"""Erase customer IDs from published outputs, retaining their sales as anonymous revenue."""

import logging
import string
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    right,
    sequence,
    substr,
    transform,
    translate,
    when,
)

from tillroll.operators.joins import salted_join
from tillroll.operators.summaries import SUMMARIES, aggregate_totals
from tillroll.schema import WALK_IN_CUSTOMER
from tillroll.sources.lake import Lake, Month, in_months, collect_months
from tillroll.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)


def erase_customers(lake: Lake, customer_ids: Collection[str]) -> set[Month]:
    """Reassign the customers' sales to the walk-in account and return the rewritten months.

    A stored ID matches if it contains a requested ID, ignoring ASCII case, that is not immediately
    followed by a digit. An erasure interrupted at any point can be completed by rerunning it.
    """
    if not all(customer_ids):
        raise ValueError("An empty id would match every customer")
    lake.prepare_for_changes()
    stored_summaries = list(filter(lake.was_written, SUMMARIES))
    non_customer_summaries = (
        summary for summary in stored_summaries if "customer_id" not in summary.keys
    )
    unaffected_summaries = list(filter(lake.is_current, non_customer_summaries))
    with scratch_scope(lake.spark):
        fact_df = lake.fact.read()
        customer_counts_df = fact_df.groupBy("customer_id").agg(
            count("*").alias("sales")
        )
        to_erase_df = stage(_filter_by_customer_ids(customer_counts_df, customer_ids))
        matched_sales_df = salted_join(
            fact_df, to_erase_df, ["customer_id"], "sales", ["transaction_id"], "semi"
        )
        if affected_months := collect_months(matched_sales_df):
            sales_df = fact_df.filter(in_months(affected_months))
            sales_df = salted_join(
                sales_df,
                to_erase_df,
                ["customer_id"],
                "sales",
                ["transaction_id"],
                "left",
            )
            new_customer_id = when(isnull("sales"), col("customer_id")).otherwise(
                WALK_IN_CUSTOMER
            )
            lake.fact.replace_months(
                sales_df.withColumn("customer_id", new_customer_id), affected_months
            )
    for summary in stored_summaries:
        if summary in unaffected_summaries:
            lake.confirm(summary)
        elif "customer_id" in summary.keys or not lake.is_current(summary):
            lake.write_totals(
                summary, aggregate_totals(lake.fact.read(), *summary.keys)
            )
    for orphaned_dir in lake.fact.leftovers():
        log.warning(
            "Remove %s: a job that broke off left it, and it may hold erased ids",
            orphaned_dir,
        )
    return affected_months


def _filter_by_customer_ids(df: DataFrame, customer_ids: Collection[str]) -> DataFrame:
    """Return distinct rows with a matching ID, joining on substrings of each requested length."""
    normalized_id = _ascii_upper(col("customer_id"))

    def extract_substring(end_pos: Column) -> Column:
        is_id_boundary = ~substr(normalized_id, end_pos + 1, lit(1)).between("0", "9")
        return when(is_id_boundary, right(left(normalized_id, end_pos), "length"))

    requested_ids = pa.table({"part": pa.array(list(customer_ids), pa.string())})
    requested_df = df.sparkSession.createDataFrame(requested_ids).withColumn(
        "part", _ascii_upper(col("part"))
    )
    id_lengths = lit(sorted(set(map(len, customer_ids)))).cast("array<int>")
    substrings = transform(sequence(lit(0), length(normalized_id)), extract_substring)
    return (
        df.filter(col("customer_id") != WALK_IN_CUSTOMER)
        .withColumn("length", explode(id_lengths))
        .withColumn("part", explode(array_compact(substrings)))
        .filter(length("part") == col("length"))
        .join(requested_df, "part", "semi")
        .select(*df.columns)
        .distinct()
    )


def _ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
