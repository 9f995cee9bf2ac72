"""Version history of each sale, with validity intervals (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillroll.functions.money import to_cents, to_dollars
from tillroll.operators.changes import VERSION_COLUMNS
from tillroll.operators.cleaning import DEDUP_ORDER_COLUMNS, is_valid, standardize
from tillroll.operators.enrichment import enrich
from tillroll.operators.joins import union_all
from tillroll.operators.key_filter import KeyBloomFilter
from tillroll.operators.ranking import with_running_totals
from tillroll.schema import TRANSACTION_ID
from tillroll.sources.scratch import stage

# IDs with more feed records than this have their history split across tasks.
LONG_HISTORY_THRESHOLD = 50_000


def build_audit_trail(fact: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per sale in `fact` with a non-null ID, plus one per change in `feed`.

    `change_kind` is `initial`, `insert`, `update` or `void`. No-op records are omitted.
    `amount_change` is the version's revenue delta, so historical figures can be reproduced.
    Long histories are split across tasks, so a placeholder ID can have any number of versions.
    """
    state = struct(*DEDUP_ORDER_COLUMNS, "total_amount").alias("state")
    records = union_all(
        [
            fact.select(TRANSACTION_ID, state),
            enrich(standardize(feed)).select(TRANSACTION_ID, *VERSION_COLUMNS, state),
            feed.filter(~is_valid()).select(TRANSACTION_ID, *VERSION_COLUMNS),
        ]
    ).dropna(subset=TRANSACTION_ID)

    hot_keys = KeyBloomFilter.of(
        feed.dropna(subset=TRANSACTION_ID), TRANSACTION_ID, LONG_HISTORY_THRESHOLD
    )
    if hot_keys.is_empty():
        versions = _build_versions(records)
    else:
        hot_key_versions = _build_versions_chunked(stage(hot_keys.matching(records)))
        versions = _build_versions(hot_keys.others(records)).unionByName(
            hot_key_versions
        )

    def get_amount_cents(state_column: str) -> Column:
        return zeroifnull(to_cents(col(f"{state_column}.total_amount")))

    change_kind = (
        when(isnull("feed_id"), "initial")
        .when(isnull("previous"), "insert")
        .when(isnull("state"), "void")
        .otherwise("update")
    )
    return versions.select(
        TRANSACTION_ID,
        "version_no",
        change_kind.alias("change_kind"),
        col("received_at").alias("valid_from"),
        "valid_to",
        "state.*",
        to_dollars(get_amount_cents("state") - get_amount_cents("previous")).alias(
            "amount_change"
        ),
    )


def _build_versions(records: DataFrame) -> DataFrame:
    """Keep records that change a sale, adding its `previous` state, `version_no` and `valid_to`."""
    # The fact table row has a null `received_at`, so it sorts first.
    window = Window.partitionBy(TRANSACTION_ID).orderBy(*VERSION_COLUMNS)
    changes = records.withColumn("previous", lag("state").over(window)).filter(
        _is_change()
    )
    return changes.select(
        *changes.columns,
        row_number().over(window).cast("bigint").alias("version_no"),
        lead("received_at").over(window).alias("valid_to"),
    )


def _build_versions_chunked(records: DataFrame) -> DataFrame:
    """Like `_build_versions`, but scales to any history length using several extra shuffles."""
    asc_order, desc_order = (
        [sort_fn(name) for name in VERSION_COLUMNS] for sort_fn in (asc, desc)
    )
    latest_state = {"latest": struct(*VERSION_COLUMNS, "state")}
    changes = (
        with_running_totals(records, [TRANSACTION_ID], asc_order, {}, latest_state)
        .select(*records.columns, col("latest_before.state").alias("previous"))
        .filter(_is_change())
    )
    negated_timestamp = {"soonest": -unix_micros("received_at")}
    versions = with_running_totals(
        changes, [TRANSACTION_ID], desc_order, {"n": lit(1)}, negated_timestamp
    )
    return versions.select(
        *changes.columns,
        (col("n_overall") - col("n_before")).alias("version_no"),
        timestamp_micros(-col("soonest_before")).alias("valid_to"),
    )


def _is_change() -> Column:
    return ~col("state").eqNullSafe(col("previous"))
