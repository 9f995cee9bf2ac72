"""Lake maintenance after merges and streaming writes: reconciliation and file compaction."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.functions.money import to_dollars
from tillroll.operators.joins import join_null_safe, union_all
from tillroll.operators.summaries import (
    SUMMARIES,
    TOTAL_COLUMNS,
    Summary,
    roll_up,
    compute_shared_totals,
    aggregate_totals,
)
from tillroll.sources.lake import MONTH_COLUMNS, FactTable, Lake, Month, in_months
from tillroll.sources.scratch import stage

log = logging.getLogger(__name__)


def reconcile(lake: Lake, summaries: Sequence[Summary] = SUMMARIES) -> DataFrame:
    """Reconcile each stored summary against the current fact table, group by group.

    `groups` is the number of groups expected from the fact table. In the stored summary,
    `missing_groups` are absent, `stale_groups` have mismatched measures or duplicate rows, and
    `surplus_groups` have no matching sales.
    """
    totals_by_name = compute_shared_totals(lake.fact.read(), summaries)
    return union_all(
        _reconcile_summary(summary, lake.read(summary), totals_by_name[summary.name])
        for summary in summaries
    )


def get_file_stats(fact: FactTable) -> DataFrame:
    """Return the data file count (`files`) and total size (`bytes`) of each month partition."""
    agg_exprs = count("*").alias("files"), F.sum("file_size").alias("bytes")
    return fact.files().groupBy(*MONTH_COLUMNS).agg(*agg_exprs)


def compact(fact: FactTable, target_file_bytes: int = 128 * 2**20) -> set[Month]:
    """Compact month partitions with more than twice the files needed at `target_file_bytes` each.

    Rows are unchanged, so summaries stay current and streams can resume. Stop other writers first.
    Returns the months that were rewritten.
    """
    fact.recover()
    stats_df = get_file_stats(fact).withColumn(
        "needed", ceil(col("bytes") / target_file_bytes)
    )
    fragmented_months = stats_df.filter(col("files") > 2 * col("needed")).collect()
    if target_file_counts := {
        (row.year, row.month): row.needed for row in fragmented_months
    }:
        fact.repack(target_file_counts)
    log.info("Compacted %d months of %s", len(target_file_counts), fact.path)
    return set(target_file_counts)


def compact_and_measure(fact: FactTable) -> DataFrame:
    """Run compaction; return each month's before/after file counts and resulting sales totals."""
    before_df = stage(
        get_file_stats(fact).toDF(*MONTH_COLUMNS, "files_before", "bytes_before")
    )
    compacted_months = compact(fact)
    stats_df = join_null_safe(before_df, get_file_stats(fact), MONTH_COLUMNS)
    return join_null_safe(
        stats_df, aggregate_totals(fact.read(), *MONTH_COLUMNS), MONTH_COLUMNS
    ).select(
        *before_df.columns,
        col("files").alias("files_after"),
        in_months(compacted_months).alias("compacted"),
        col("sale_count").alias("row_count"),
        "units",
        to_dollars(col("cents")).alias("revenue"),
    )


def _reconcile_summary(
    summary: Summary, stored_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Compare stored rows with expected totals using a union and one shuffle, avoiding a sort."""

    def count_groups(state: str) -> Column:
        return count_if(col("state") == state).alias(f"{state}_groups")

    stored_aliases = {name: f"_stored_{name}" for name in summary.measures}
    tagged_df = stored_df.withColumnsRenamed(stored_aliases).withColumn(
        "_copies", lit(1)
    )
    combined_df = union_all(
        [totals_df.select(*summary.keys, *TOTAL_COLUMNS), tagged_df]
    )
    stored_measures = (F.min(name).alias(name) for name in stored_aliases.values())
    groups_df = roll_up(
        combined_df,
        *summary.keys,
        also=[count("_copies").alias("_copies"), *stored_measures],
    )
    # A summary without grouping keys has one row even if there are no sales.
    is_expected = isnotnull("sale_count") | lit(not summary.keys)
    has_mismatch = struct(*stored_aliases.values()) != struct(
        *summary.measure_columns()
    )
    state = (
        when(col("_copies") == 0, "missing")
        .when(~is_expected, "surplus")
        .when((col("_copies") > 1) | has_mismatch, "stale")
    )
    return groups_df.select(state.alias("state"), is_expected.alias("due")).agg(
        lit(summary.name).alias("summary"),
        count_if("due").alias("groups"),
        *map(count_groups, ("missing", "stale", "surplus")),
        (count("state") == 0).alias("up_to_date"),
    )
