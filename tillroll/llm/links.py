"""Cluster rows from their similarity links without materialising or shuffling the links.

Exact duplicates collapse into a single node, identified by their minimum key. For each linked node,
a comparison task emits only a link count and an anchor node in the same cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    zeroifnull,
)

from tillroll.llm.arrays import to_numpy
from tillroll.llm.documents import KEY_TYPE
from tillroll.operators.components import connected_components
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import stage

LINK_SUMMARY_SCHEMA = f"node {KEY_TYPE}, n_links long, anchor {KEY_TYPE}"


def collapse_exact_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage and return the input rows and a deduplicated table with one node per digest.

    `rows` must have `key` and `digest` columns. Each node has an id (`node`), a row count
    (`copies`) and the remaining columns of an arbitrary duplicate. Rows with a null digest are
    excluded from the node table.
    """
    value_aggs = [
        any_value(name).alias(name) for name in rows.drop("key", "digest").columns
    ]
    staged_rows = stage(rows.withColumn("serial", monotonically_increasing_id()))
    by_digest = staged_rows.filter(col("digest").isNotNull()).groupBy("digest")
    nodes = by_digest.agg(
        F.min("key").alias("node"), count("*").alias("copies"), *value_aggs
    )
    return staged_rows, stage(nodes)


def summarise_links(
    nodes: pa.RecordBatch, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Aggregate links between row indices `src` and `dst` into a `LINK_SUMMARY_SCHEMA` batch."""
    copies = to_numpy(nodes["copies"])
    node_count = len(nodes)
    link_counts = np.bincount(src, copies[dst], node_count) + np.bincount(
        dst, copies[src], node_count
    )
    linked_indices = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": nodes["node"].take(linked_indices),
            "n_links": link_counts[linked_indices].astype(np.int64),
            "anchor": nodes["node"].take(
                _find_component_roots(node_count, src, dst)[linked_indices]
            ),
        }
    )


def assign_clusters(
    rows: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each row's `key`, link count (`n_links`) and its cluster's minimum key (`keeper`).

    `rows` and `nodes` come from `collapse_exact_duplicates`. Each link must be counted in exactly
    one summary.
    """
    summaries = stage(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges = summaries.select(col("node").alias("a"), col("anchor").alias("b"))
    linked_nodes = link_counts.join(connected_components(link_counts, edges), "node")
    clusters = (
        nodes.join(linked_nodes, "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
        .select(
            "digest", "copies", "n_links", coalesce("component", "node").alias("keeper")
        )
    )
    keys = rows.select("key", "digest", "serial")
    has_digest = col("digest").isNotNull()
    assignments = salted_join(
        keys.filter(has_digest),
        stage(clusters),
        ["digest"],
        "copies",
        ["serial"],
        how="left",
    )
    return assignments.unionByName(
        keys.filter(~has_digest), allowMissingColumns=True
    ).select(
        "key",
        zeroifnull("n_links").alias("n_links"),
        coalesce("keeper", "key").alias("keeper"),
    )


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
