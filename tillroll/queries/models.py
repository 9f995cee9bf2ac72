"""Models trained on the enriched sales. Sales after a model's cutoff are held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics.customers import compute_rfm_values
from tillroll.models.categories import suggest_categories
from tillroll.models.forecast import forecast_store_revenue
from tillroll.models.recommendations import recommend_products
from tillroll.models.repeat_purchase import score_repeat_purchase
from tillroll.models.segments import segment_customers
from tillroll.queries.analytics import YEAR_END
from tillroll.queries.cleaning import enrich_sales

# Default training cutoffs, which hold out the last quarter and the last four weeks of 2024.
QUARTER_CUTOFF = date(2024, 9, 30)
FORECAST_CUTOFF = date(2024, 12, 3)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(compute_rfm_values(enrich_sales(spark, data_dir), as_of))


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast four weeks of revenue per store, alongside a naive baseline and actuals."""
    return forecast_store_revenue(enrich_sales(spark, data_dir), cutoff)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Predict each customer's next-quarter repeat purchase probability, with the actual outcome."""
    return score_repeat_purchase(enrich_sales(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Recommend ten ranked products per customer, excluding those already purchased."""
    return recommend_products(enrich_sales(spark, data_dir), cutoff)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category with a model trained on other products' names and prices."""
    return suggest_categories(enrich_sales(spark, data_dir))
