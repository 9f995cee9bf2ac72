"""Product recommendations based on each customer's category affinity.

A product's score is the probability that it is the customer's next purchase:

    P(category | customer)  x  P(product | category)

The first factor is the customer's category distribution, smoothed towards the global distribution
when they have few purchases. The second is the product's share of buyers within its category.

The product ranking within a category is the same for all customers, as is the ranking across
categories they have never bought from. The exact top N can therefore be found among the top entries
of a few shared lists, without scoring every customer against the full catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    when,
)

from tillroll.analytics.customers import filter_identified_sales
from tillroll.functions.rows import build_struct
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import top_per_group, with_running_totals
from tillroll.sources.scratch import stage


def recommend_products(
    sales_df: DataFrame, cutoff: date, top_n: int = 10, prior_weight: float = 4.0
) -> DataFrame:
    """Recommend the `top_n` products that each identified customer had not bought by `cutoff`.

    Only sales up to `cutoff` are used. The global category distribution acts as a prior worth
    `prior_weight` of the customer's own purchases.
    """
    train_df = filter_identified_sales(sales_df).filter(
        col("transaction_date") <= cutoff
    )
    purchases_df = stage(
        train_df.dropna(subset="product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.min("category").alias("category"))
    )
    products_df = stage(_compute_product_popularity(purchases_df))
    interactions_df = purchases_df.drop("category")
    affinities_df = stage(
        salted_join(
            interactions_df,
            products_df,
            ["product_id"],
            "buyers",
            spread_by=["customer_id"],
        )
        .select("customer_id", explode("lists").alias("list"))
        .groupBy("customer_id", "list")
        .agg(count("*").alias("owned"))
    )

    # The first `owned + top_n` entries of a list suffice, even if purchased products rank highest.
    candidate_rank = explode(sequence(lit(0), col("owned") + top_n - 1)).alias(
        "products_before"
    )
    candidate_ranks_df = affinities_df.select("*", candidate_rank)
    join_keys = ["list", "products_before"]
    # The join keys are skewed because every customer looks up the same few top ranks.
    ranked_df = stage(
        _rank_products(products_df).join(
            candidate_ranks_df.groupBy(*join_keys).count(), join_keys
        )
    )
    candidates_df = salted_join(
        candidate_ranks_df, ranked_df, join_keys, "count", spread_by=["customer_id"]
    )
    prior = prior_weight * col("buyers") / products_df.agg(F.sum("buyers")).scalar()
    affinity = when(~col("list.overall"), col("owned") * col("list_share")).otherwise(0)
    scored_df = candidates_df.select(
        "customer_id", "product_id", (affinity + prior).alias("score")
    )

    unpurchased_df = (
        scored_df.unionByName(interactions_df, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_bought"))
        .filter(~col("is_bought"))
    )
    top_n_df = top_per_group(
        unpurchased_df, ["customer_id"], [desc("score"), asc("product_id")], top_n
    )
    return top_n_df.select("customer_id", "position", "product_id")


def _compute_product_popularity(purchases_df: DataFrame) -> DataFrame:
    """Count each product's buyers and assign its `lists`: most frequent category and overall."""
    top_category = min_by(
        "category", build_struct(rarity=-col("count"), name=col("category"))
    )
    lists = array(
        build_struct(overall=False, category=top_category),
        build_struct(overall=True, category=""),
    )
    category_counts_df = purchases_df.groupBy("product_id", "category").count()
    return category_counts_df.groupBy("product_id").agg(
        F.sum("count").alias("buyers"), lists.alias("lists")
    )


def _rank_products(products_df: DataFrame) -> DataFrame:
    """Rank the products in each list by descending buyer count."""
    entries_df = products_df.select(
        "product_id", "buyers", explode("lists").alias("list")
    )
    ranked_df = with_running_totals(
        entries_df,
        keys=["list"],
        order=[desc("buyers"), asc("product_id")],
        sums={"products": lit(1), "buyers": col("buyers")},
    )
    list_share = (col("buyers") / col("buyers_overall")).alias("list_share")
    return ranked_df.select(
        "list", "products_before", "product_id", "buyers", list_share
    )
