"""Queries for the seven standard summaries, top-N rankings and the final report."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import summaries
from tillroll.operators.ranking import with_position
from tillroll.plans import report
from tillroll.queries.cleaning import WITH_SALES, enrich_sales
from tillroll.sources.scratch import stage

# SQL aggregates over `WITH_SALES`. Averages are rounded half-up using integer arithmetic.
REVENUE = "(sum(cents) / 100)"
UNITS = "sum(quantity)::BIGINT"
MEAN_VALUE = "((2 * sum(cents) + count(*)) // (2 * count(*)) / 100)"
MEAN_PRICE = """((sum((unit_price::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT)
    + 5000000 * count(*)) // (10000000 * count(*)) / 100)"""

# These omit the WITH clause so other queries can reuse them with a different `sales` CTE.
BY_DAY = f"""
SELECT transaction_date, day_name, count(transaction_id) AS total_transactions,
    {UNITS} AS total_units_sold, {REVENUE} AS daily_revenue, {MEAN_VALUE} AS avg_transaction_value
FROM sales GROUP BY ALL ORDER BY transaction_date NULLS FIRST"""
BY_CUSTOMER = f"""
SELECT customer_id, count(transaction_id) AS total_purchases, {UNITS} AS total_items_bought,
    {REVENUE} AS total_spent, {MEAN_VALUE} AS avg_purchase_value,
    min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM sales GROUP BY ALL ORDER BY total_spent DESC, customer_id NULLS LAST"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, units, revenue and averages by category, highest revenue first."""
    return summaries.SALES_BY_CATEGORY.of(enrich_sales(spark, data_dir))


SALES_BY_CATEGORY_SQL = f"""{WITH_SALES}
SELECT category, count(transaction_id) AS total_transactions, {UNITS} AS total_units_sold,
    {REVENUE} AS total_revenue, {MEAN_VALUE} AS avg_transaction_value,
    {MEAN_PRICE} AS avg_unit_price
FROM sales GROUP BY ALL ORDER BY total_revenue DESC, category"""


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, units, revenue and average value by region, highest revenue first."""
    return summaries.SALES_BY_REGION.of(enrich_sales(spark, data_dir))


SALES_BY_REGION_SQL = f"""{WITH_SALES}
SELECT region, count(transaction_id) AS total_transactions, {UNITS} AS total_units_sold,
    {REVENUE} AS total_revenue, {MEAN_VALUE} AS avg_transaction_value
FROM sales GROUP BY ALL ORDER BY total_revenue DESC, region NULLS LAST"""


def sales_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, revenue and average value by payment method, most used first."""
    return summaries.SALES_BY_PAYMENT.of(enrich_sales(spark, data_dir))


SALES_BY_PAYMENT_SQL = f"""{WITH_SALES}
SELECT payment_method, count(transaction_id) AS total_transactions, {REVENUE} AS total_revenue,
    {MEAN_VALUE} AS avg_transaction_value
FROM sales GROUP BY ALL ORDER BY total_transactions DESC, payment_method NULLS LAST"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, units, revenue and average value by day, null dates first."""
    return summaries.DAILY_SALES.of(enrich_sales(spark, data_dir))


DAILY_SALES_SQL = WITH_SALES + BY_DAY


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, items, spend and first and last date by customer, highest spend first."""
    return summaries.CUSTOMER_SUMMARY.of(enrich_sales(spark, data_dir))


CUSTOMER_SUMMARY_SQL = WITH_SALES + BY_CUSTOMER


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, units, revenue and average price by product ID, name and category."""
    return summaries.PRODUCT_PERFORMANCE.of(enrich_sales(spark, data_dir))


PRODUCT_PERFORMANCE_SQL = f"""{WITH_SALES}
SELECT product_id, product_name, category, count(transaction_id) AS times_purchased,
    {UNITS} AS total_units_sold, {REVENUE} AS total_revenue, {MEAN_PRICE} AS avg_selling_price
FROM sales GROUP BY ALL
ORDER BY total_revenue DESC, product_id NULLS LAST, product_name NULLS LAST, category"""


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, revenue and average value by store and region."""
    return summaries.STORE_PERFORMANCE.of(enrich_sales(spark, data_dir))


STORE_PERFORMANCE_SQL = f"""{WITH_SALES}
SELECT store_id, region, count(transaction_id) AS total_transactions, {REVENUE} AS total_revenue,
    {MEAN_VALUE} AS avg_transaction_value
FROM sales GROUP BY ALL ORDER BY total_revenue DESC, store_id NULLS LAST, region NULLS LAST"""

# SQL query for each summary, keyed by summary name.
SUMMARY_SQL_BY_NAME = {
    "sales_by_category": SALES_BY_CATEGORY_SQL,
    "sales_by_region": SALES_BY_REGION_SQL,
    "sales_by_payment": SALES_BY_PAYMENT_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "store_performance": STORE_PERFORMANCE_SQL,
}


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, total revenue and average transaction value."""
    return summaries.OVERALL_STATS.unordered(enrich_sales(spark, data_dir))


OVERALL_STATS_SQL = f"""{WITH_SALES}
SELECT count(*) AS total_transactions, {REVENUE} AS total_revenue,
    {MEAN_VALUE} AS avg_transaction_value
FROM sales"""


def sorted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and row number in the customer summary's sort order."""
    summary = summaries.CUSTOMER_SUMMARY
    spend = summary.unordered(enrich_sales(spark, data_dir)).select(
        "customer_id", "total_spent"
    )
    return with_position(spend, keys=[], order=summary.order())


CUSTOMER_POSITIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id NULLS LAST) AS position,
    customer_id, total_spent
FROM ({CUSTOMER_SUMMARY_SQL})"""


def top_categories(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top categories by revenue."""
    return sales_by_category(spark, data_dir).limit(limit)


TOP_CATEGORIES_SQL = f"{SALES_BY_CATEGORY_SQL} LIMIT 5"


def regional_ranking(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top regions by revenue."""
    return sales_by_region(spark, data_dir).limit(limit)


TOP_REGIONS_SQL = f"{SALES_BY_REGION_SQL} LIMIT 20"


def top_products(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the name, category, units and revenue of the top products by revenue."""
    top_df = product_performance(spark, data_dir).limit(limit)
    return top_df.drop("product_id", "times_purchased", "avg_selling_price")


TOP_PRODUCTS_SQL = f"""
SELECT product_name, category, total_units_sold, total_revenue
FROM ({PRODUCT_PERFORMANCE_SQL} LIMIT 5)"""


def summary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and stores split across summary rows by a varying name, category or region."""
    return summaries.find_key_conflicts(enrich_sales(spark, data_dir))


KEY_CONFLICTS_SQL = f"""
SELECT kind, entity_id, count(*) OVER entity AS variants, label AS main_label,
    category AS main_category, total_revenue AS main_revenue,
    (sum(cents) OVER entity - cents) / 100 AS other_revenue
FROM (
    SELECT *, round(total_revenue * 100)::HUGEINT AS cents FROM (
        SELECT 'product' AS kind, product_id AS entity_id, product_name AS label, category,
            total_revenue
        FROM ({PRODUCT_PERFORMANCE_SQL})
        UNION ALL
        SELECT 'store', store_id, region, NULL, total_revenue FROM ({STORE_PERFORMANCE_SQL})))
WHERE entity_id IS NOT NULL
WINDOW entity AS (PARTITION BY kind, entity_id)
QUALIFY variants > 1
    AND row_number() OVER (entity ORDER BY cents DESC, label NULLS LAST, category) = 1"""


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the final report with a timestamp and return its lines as a DataFrame."""
    report_df = stage(report.build_report(enrich_sales(spark, data_dir)))
    print(report.render(report_df))
    return report_df


REPORT_LINES_SQL = f"""
SELECT section, position::INT AS position, label, category, transactions, units, revenue,
    avg_value, avg_unit_price, revenue_text, avg_value_text
FROM (
    SELECT 'overall' AS section, 1 AS position, total_transactions AS transactions,
        total_revenue AS revenue, avg_transaction_value AS avg_value,
        format('${{:,.2f}}', total_revenue) AS revenue_text,
        format('${{:,.2f}}', avg_transaction_value) AS avg_value_text
    FROM ({OVERALL_STATS_SQL})
    UNION ALL BY NAME
    SELECT 'top_categories' AS section,
        row_number() OVER (ORDER BY total_revenue DESC, category) AS position, category AS label,
        total_transactions AS transactions, total_units_sold AS units, total_revenue AS revenue,
        avg_transaction_value AS avg_value, avg_unit_price
    FROM ({TOP_CATEGORIES_SQL})
    UNION ALL BY NAME
    SELECT 'regions' AS section,
        row_number() OVER (ORDER BY total_revenue DESC, region NULLS LAST) AS position,
        region AS label, total_transactions AS transactions, total_units_sold AS units,
        total_revenue AS revenue, avg_transaction_value AS avg_value
    FROM ({TOP_REGIONS_SQL})
    UNION ALL BY NAME
    SELECT 'top_products' AS section,
        row_number() OVER (ORDER BY total_revenue DESC, product_id NULLS LAST,
            product_name NULLS LAST, category) AS position,
        product_name AS label, category, total_units_sold AS units, total_revenue AS revenue
    FROM ({PRODUCT_PERFORMANCE_SQL} LIMIT 5))"""
