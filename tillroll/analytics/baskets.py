"""Market basket analysis. A basket is one visit: an identified customer, a store and a date."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, size, struct

from tillroll.analytics.customers import filter_identified_sales
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import Baskets
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import stage


def build_visit_baskets(sales: DataFrame, max_size: int) -> Baskets:
    """Build a basket of distinct products for each visit."""
    visit_key = struct("customer_id", "store_id", "transaction_date")
    valid_sales = filter_identified_sales(sales).dropna(
        subset=["store_id", "product_id"]
    )
    basket_items = valid_sales.select(
        visit_key.alias("basket"), col("product_id").alias("item")
    )
    return Baskets.of(basket_items, max_size)


def find_frequent_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence and lift."""
    baskets = build_visit_baskets(sales, max_size=2)
    confidence_a = col("baskets") / col("baskets_a")
    return _count_frequent_pairs(baskets, min_baskets).select(
        "product_a",
        "product_b",
        "baskets",
        confidence_a.alias("confidence_a"),
        (col("baskets") / col("baskets_b")).alias("confidence_b"),
        (confidence_a / (col("baskets_b") / baskets.count)).alias("lift"),
    )


def frequent_sets(
    sales: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: float = 0.0002,
) -> DataFrame:
    """Return frequent itemsets of 2 to `max_size` products as bundle candidates.

    An itemset must appear in at least `min_baskets` baskets and at least a `min_support` fraction
    of all baskets.
    """
    baskets = build_visit_baskets(sales, max_size)
    min_support_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count)
    )
    return baskets.frequent_sets(min_support_count).select(
        col("items").alias("product_ids"), size("items").alias("set_size"), "baskets"
    )


def find_affinity_groups(
    sales: DataFrame, min_baskets: int = 3, min_confidence_pct: int = 5
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and in at least
    `min_confidence_pct` percent of the baskets containing the less frequent product. Each group's
    ID is its lowest product ID.
    """
    baskets = build_visit_baskets(sales, max_size=2)
    meets_min_confidence = (
        col("baskets") * 100 >= least("baskets_a", "baskets_b") * min_confidence_pct
    )
    edges = _count_frequent_pairs(baskets, min_baskets).filter(meets_min_confidence)
    components = connected_components(
        nodes=baskets.contents.select(col("item").alias("node")).distinct(),
        links=edges.select(col("product_a").alias("a"), col("product_b").alias("b")),
    )
    return components.select(
        col("node").alias("product_id"),
        col("component").alias("group_id"),
        col("size").alias("group_size"),
    )


def _count_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return frequent pairs with basket counts for the pair and for each of its products."""
    items = col("items")
    item_counts = stage(baskets.item_counts())
    pairs = baskets.frequent_sets(min_baskets)
    pairs = pairs.select(
        items[0].alias("product_a"), items[1].alias("product_b"), "baskets"
    )
    for side, other_side in ("ab", "ba"):
        join_key = f"product_{side}"
        count_col = f"baskets_{side}"
        pairs = salted_join(
            pairs,
            item_counts.toDF(join_key, count_col),
            [join_key],
            count_col,
            [f"product_{other_side}"],
        )
    return pairs
