"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, xxhash64

from tillroll.functions.rows import explode_structs, build_struct
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import stage


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component` (the smallest node ID) and component `size`.

    `links` holds undirected edges between `a` and `b`. Each iteration merges nodes into nearby
    nodes of low random rank, which shrinks the graph by a constant factor even for a long path.
    Every iteration is materialized, so executor loss costs at most one iteration, and joins are
    salted to spread the edges of high-degree nodes across tasks.
    """
    edges_df = stage(_simplify_edges(links))
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = _find_merge_targets(edges_df, seed=len(mappings))
        for endpoint in "ab":
            edges_df = _relabel_nodes(edges_df, endpoint, mapping_df, weight="degree")
        edges_df = stage(_simplify_edges(edges_df))
        mappings.append(mapping_df)

    labelled_df = nodes.select("node", col("node").alias("target"))
    if mappings:
        labelled_df = nodes.select("node").join(
            _compose_merges(mappings), "node", "left"
        )
        labelled_df = labelled_df.select(
            "node", coalesce("target", "node").alias("target")
        )
    labelled_df = stage(labelled_df)
    components_df = stage(
        labelled_df.groupBy("target").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
    )
    return salted_join(
        labelled_df, components_df, ["target"], "size", spread_by=["node"]
    ).drop("target")


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loops_df = edges_df.filter(col("a") != col("b"))
    return non_loops_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Compute the `degree` and merge `target` of each `node`.

    A node's parent is its lowest-ranked neighbour. The target is its parent or grandparent,
    whichever has the lower rank.
    """

    def random_rank(column: str) -> Column:
        return build_struct(draw=xxhash64(lit(seed), column), node=col(column))

    directed_edges = [
        build_struct(node=col(src), other=col(dst)) for src, dst in ("ab", "ba")
    ]
    parent = F.min(random_rank("other"))["node"].alias("hook")
    degree = count("*").alias("degree")
    parents_df = stage(
        edges_df.select(explode_structs(directed_edges))
        .groupBy("node")
        .agg(parent, degree)
    )
    grandparents_df = parents_df.toDF("hook", "onward", "hook_degree")
    joined_df = salted_join(
        parents_df, grandparents_df, ["hook"], "hook_degree", spread_by=["node"]
    )
    target = least(random_rank("hook"), random_rank("onward"))["node"].alias("target")
    return stage(joined_df.select("node", "degree", target))


def _relabel_nodes(
    df: DataFrame, column: str, mapping_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Replace the nodes in `column` with their merge targets, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.withColumnRenamed("target", "renamed").withColumnRenamed(
        "node", column
    )
    joined_df = salted_join(
        df, lookup_df, [column], weight, spread_by=df.columns, how="left"
    )
    return joined_df.withColumn(column, coalesce("renamed", column)).select(*df.columns)


def _compose_merges(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final target by joining the mappings in reverse order, smallest first."""
    *earlier_mappings, composed_df = (
        mapping_df.select("node", "target") for mapping_df in mappings
    )
    for mapping_df in reversed(earlier_mappings):
        composed_df = stage(_relabel_nodes(mapping_df, "target", composed_df))
    return composed_df
