"""Category prediction for products whose sales are all categorized as `Unknown`.

The features are the words in a product's names and its price level. Each feature votes for the
category in which it is most frequent, with a high weight for a specific word like "skillet" and
a near-zero weight for a generic one like "compact". The model has one row per feature and grows
with the vocabulary, so it is joined as a table and never collected to the driver.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    explode,
    floor,
    isnull,
    lit,
    log2,
    substring,
    when,
)

from tillroll.functions.rows import build_struct
from tillroll.functions.text import words
from tillroll.operators.cleaning import UNKNOWN_CATEGORY
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import stage

# Vote weight is feature purity raised to this power, so a strong feature outweighs many weak ones.
_WEIGHT_EXPONENT = 3


def suggest_categories(
    sales_df: DataFrame, test_id_suffixes: Collection[str] = ("0", "5")
) -> DataFrame:
    """Return each product's `role`, `known_category` and `predicted_category`.

    Products without a known category are `unlabelled`. The rest are held out as `test` to measure
    accuracy if their ID's last character is in `test_id_suffixes`, and are otherwise `train`.
    """
    price_level = floor(log2(when(col("unit_price") > 0, col("unit_price"))))
    variants_df = stage(
        sales_df.dropna(subset="product_id")
        .groupBy(
            "product_id", "product_name", "category", price_level.alias("price_level")
        )
        .count()
    )
    products_df = stage(_labelled_products(variants_df, test_id_suffixes))
    train_df = products_df.filter(col("role") == "train").select(
        "product_id", "known_category"
    )

    price_feature = concat(lit("price:"), col("price_level").cast("string"))
    all_features = array_append(words(coalesce("product_name", lit(""))), price_feature)
    exploded_df = variants_df.select("product_id", explode(all_features).alias("clue"))
    features_df = stage(exploded_df.dropna().distinct())
    model_df = stage(_compute_feature_votes(features_df, train_df))
    votes_df = salted_join(
        features_df, model_df, ["clue"], "products", spread_by=["product_id"]
    )
    scores_df = votes_df.groupBy("product_id", "known_category").agg(
        F.sum("weight").alias("count")
    )
    predictions_df = scores_df.groupBy("product_id").agg(
        _weighted_mode("known_category").alias("winner")
    )

    majority_class = (
        train_df.groupBy("known_category")
        .count()
        .agg(_weighted_mode("known_category"))
        .scalar()
    )
    predicted = coalesce("winner", majority_class).alias("predicted_category")
    return products_df.join(predictions_df, "product_id", "left").select(
        *products_df.columns, predicted
    )


def _labelled_products(
    variants_df: DataFrame, test_id_suffixes: Collection[str]
) -> DataFrame:
    label = when(~col("category").isin(UNKNOWN_CATEGORY, ""), col("category")).alias(
        "label"
    )
    label_counts_df = variants_df.groupBy("product_id", label).agg(
        F.sum("count").alias("count")
    )
    products_df = label_counts_df.groupBy("product_id").agg(
        _weighted_mode("label").alias("known_category")
    )
    role = (
        when(isnull("known_category"), "unlabelled")
        .when(substring("product_id", -1, 1).isin(list(test_id_suffixes)), "test")
        .otherwise("train")
    )
    return products_df.select("product_id", role.alias("role"), "known_category")


def _compute_feature_votes(features_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute each feature's category and weight. Weights are decimals so that ties are exact."""
    counts_df = (
        features_df.join(train_df, "product_id")
        .groupBy("clue", "known_category")
        .count()
    )
    # Smooth the denominator with a pseudocount so that a feature seen once does not get purity 1.
    purity = F.max("count") / (F.sum("count") + 1)
    return counts_df.groupBy("clue").agg(
        _weighted_mode("known_category").alias("known_category"),
        F.pow(purity, _WEIGHT_EXPONENT).cast("decimal(7,6)").alias("weight"),
        F.sum("count").alias("products"),
    )


def _weighted_mode(column: str) -> Column:
    """Aggregate to the non-null value with the highest `count`, breaking ties by smallest value."""
    sort_key = build_struct(
        missing=isnull(column), rarity=-col("count"), value=col(column)
    )
    return F.min(sort_key)["value"]
