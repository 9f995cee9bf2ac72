"""Analytics queries on the enriched sales: trends, stores, products, customers and baskets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import baskets, customers, products, sketches, stores, trends
from tillroll.queries.cleaning import WITH_SALES, enrich_sales
from tillroll.queries.summaries import REVENUE, UNITS
from tillroll.sources.scratch import stage_result

# Default as-of date for customer scoring.
YEAR_END = date(2024, 12, 31)

_HAS_DATE_AND_CUSTOMER = (
    "transaction_date IS NOT NULL AND customer_id <> 'CUST000000000'"
)


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, revenue share, and MoM and YoY growth ratios per category."""
    return trends.compute_category_growth(enrich_sales(spark, data_dir))


CATEGORY_GROWTH_SQL = f"""{WITH_SALES},
monthly AS (
    SELECT category, year, month, year * 12 + month AS number, sum(cents) AS cents
    FROM sales WHERE year IS NOT NULL GROUP BY ALL)
SELECT this.category, this.year, this.month, this.cents / 100 AS revenue,
    this.cents / nullif(sum(this.cents) OVER (PARTITION BY this.number), 0) AS month_share,
    this.cents / nullif(month_ago.cents, 0) AS ratio_to_last_month,
    this.cents / nullif(year_ago.cents, 0) AS ratio_to_last_year
FROM monthly AS this
LEFT JOIN monthly AS month_ago
    ON month_ago.category = this.category AND month_ago.number = this.number - 1
LEFT JOIN monthly AS year_ago
    ON year_ago.category = this.category AND year_ago.number = this.number - 12"""


def revenue_price_volume_bridge(
    spark: SparkSession,
    data_dir: str,
    base_year: int = 2023,
    comparison_year: int = 2024,
) -> DataFrame:
    """Split each category's revenue change into volume, price, and new and lost product effects."""
    return trends.compute_price_volume_bridge(
        enrich_sales(spark, data_dir), base_year, comparison_year
    )


PRICE_VOLUME_BRIDGE_SQL = f"""{WITH_SALES},
items AS (
    SELECT category, sum(cents) FILTER (year = 2023) AS was, sum(cents) FILTER (year = 2024) AS now,
        sum(quantity) FILTER (year = 2023) AS units,
        (2 * was * sum(quantity) FILTER (year = 2024) + units) // (2 * units) AS repriced
    FROM sales WHERE year IN (2023, 2024) GROUP BY category, product_id)
SELECT category, coalesce(sum(was), 0) / 100 AS revenue_before,
    coalesce(sum(repriced - was), 0) / 100 AS volume_effect,
    coalesce(sum(now - repriced), 0) / 100 AS price_effect,
    coalesce(sum(now) FILTER (was IS NULL), 0) / 100 AS new_revenue,
    coalesce(sum(was) FILTER (now IS NULL), 0) / 100 AS lost_revenue,
    coalesce(sum(now), 0) / 100 AS revenue_after
FROM items GROUP BY category"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category, region and payment method, including all subtotals."""
    return trends.cube(enrich_sales(spark, data_dir))


SALES_CUBE_SQL = f"""{WITH_SALES}
SELECT grouping(category, region, payment_method)::INT AS rollup_level, category, region,
    payment_method, count(transaction_id) AS total_transactions, {UNITS} AS total_units_sold,
    {REVENUE} AS total_revenue
FROM sales GROUP BY CUBE (category, region, payment_method) HAVING count(*) > 0"""


def price_tier_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's sales distribution by price tier and transaction size."""
    return trends.compute_tier_size_mix(enrich_sales(spark, data_dir))


TIER_SIZE_MIX_SQL = f"""{WITH_SALES}
SELECT category, price_tier, count(*) FILTER (transaction_size = 'Small') AS small_sales,
    count(*) FILTER (transaction_size = 'Medium') AS medium_sales,
    count(*) FILTER (transaction_size = 'Large') AS large_sales, {REVENUE} AS revenue,
    sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY category), 0) AS category_share
FROM sales GROUP BY category, price_tier"""


def weekday_sales_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily revenue by region and day of week."""
    return trends.compute_weekday_revenue(enrich_sales(spark, data_dir))


WEEKDAY_PATTERN_SQL = f"""{WITH_SALES}
SELECT region, day_of_week, day_name, count(DISTINCT transaction_date) AS trading_days,
    count(*) AS sale_count, {REVENUE} AS revenue,
    (2 * sum(cents) + trading_days) // (2 * trading_days) / 100 AS avg_daily_revenue
FROM sales WHERE transaction_date IS NOT NULL GROUP BY region, day_of_week, day_name"""


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store with trailing 7-day, 28-day and year-to-date totals."""
    return stores.compute_rolling_revenue(enrich_sales(spark, data_dir))


ROLLING_REVENUE_SQL = f"""{WITH_SALES},
days AS (
    SELECT store_id, transaction_date, year, sum(cents) AS cents FROM sales
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL)
SELECT store_id, transaction_date, cents / 100 AS daily_revenue,
    sum(cents) OVER (history RANGE INTERVAL 6 DAYS PRECEDING) / 100 AS revenue_7d,
    sum(cents) OVER (history RANGE INTERVAL 27 DAYS PRECEDING) / 100 AS revenue_28d,
    sum(cents) OVER (PARTITION BY store_id, year ORDER BY transaction_date) / 100 AS revenue_ytd
FROM days WINDOW history AS (PARTITION BY store_id ORDER BY transaction_date)"""


def store_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue within each region and compute their share of regional revenue."""
    return stores.rank_stores_in_region(enrich_sales(spark, data_dir))


STORE_RANKS_SQL = f"""{WITH_SALES}
SELECT region, store_id, {REVENUE} AS revenue,
    rank() OVER (PARTITION BY region ORDER BY sum(cents) DESC) AS region_rank,
    sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY region), 0) AS region_share
FROM sales WHERE store_id IS NOT NULL GROUP BY region, store_id"""


def top_products_per_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each region and month."""
    return products.get_top_products_by_region_and_month(enrich_sales(spark, data_dir))


MONTHLY_TOP_PRODUCTS_SQL = f"""{WITH_SALES}
SELECT region, year, month,
    (row_number() OVER (PARTITION BY region, year, month ORDER BY sum(cents) DESC, product_id))::INT
        AS position,
    product_id, {UNITS} AS units, {REVENUE} AS revenue
FROM sales WHERE year IS NOT NULL AND product_id IS NOT NULL
GROUP BY region, year, month, product_id QUALIFY position <= 5"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share: A (first 80%), B (next 15%) or C (rest)."""
    return products.assign_abc_classes(enrich_sales(spark, data_dir))


ABC_CLASSES_SQL = f"""{WITH_SALES},
ranked AS (
    SELECT product_id, sum(cents) AS own, row_number() OVER best_first AS position,
        sum(sum(cents)) OVER best_first AS through, sum(sum(cents)) OVER () AS overall
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
    WINDOW best_first AS (ORDER BY sum(cents) DESC, product_id))
SELECT product_id, own / 100 AS revenue, position, through / nullif(overall, 0) AS cumulative_share,
    CASE WHEN (through - own) * 100 < overall * 80 THEN 'A'
        WHEN (through - own) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above ten times or below one tenth of the product's median price."""
    return products.find_price_outliers(enrich_sales(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""{WITH_SALES},
priced AS (
    SELECT transaction_id, product_id, unit_price, unit_price::VARCHAR::DECIMAL(28, 12) AS price
    FROM sales WHERE product_id IS NOT NULL AND unit_price > 0),
medians AS (
    SELECT product_id, list(unit_price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
        median_price::VARCHAR::DECIMAL(28, 12) AS usual
    FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT transaction_id, product_id, unit_price, median_price,
    CASE WHEN price > usual THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_id) WHERE price > usual * 10 OR price * 10 < usual"""


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(enrich_sales(spark, data_dir), as_of)


RFM_SCORES_SQL = f"""{WITH_SALES},
buyers AS (
    SELECT customer_id, (DATE '{YEAR_END}' - max(transaction_date))::INT AS recency_days,
        count(*) AS purchases, {REVENUE} AS spent
    FROM sales WHERE {_HAS_DATE_AND_CUSTOMER} AND transaction_date <= DATE '{YEAR_END}' GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(enrich_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""{WITH_SALES},
members AS (
    SELECT customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month
    FROM sales WHERE {_HAS_DATE_AND_CUSTOMER} GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, {REVENUE} AS revenue
FROM sales JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
WHERE transaction_date IS NOT NULL GROUP BY cohort_month, months_since, cohort_size"""


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases, adding days since the previous one and cumulative spend."""
    return customers.build_purchase_history(enrich_sales(spark, data_dir))


PURCHASE_HISTORY_SQL = f"""{WITH_SALES}
SELECT transaction_id, customer_id, transaction_date, total_amount,
    row_number() OVER history AS purchase_no,
    (transaction_date - lag(transaction_date) OVER history)::INT AS days_since_previous,
    sum(cents) OVER history / 100 AS running_spent
FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id NULLS LAST)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that frequently occur in the same basket, with confidence and lift."""
    return baskets.find_frequent_pairs(enrich_sales(spark, data_dir))


_WITH_BASKETS = f"""{WITH_SALES},
contents AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, transaction_date) AS basket,
        product_id AS item
    FROM sales WHERE {_HAS_DATE_AND_CUSTOMER} AND store_id IS NOT NULL AND product_id IS NOT NULL),
items AS (SELECT item, count(*) AS holding FROM contents GROUP BY item),
pairs AS (
    SELECT product_a, product_b, baskets, a.holding AS baskets_a, b.holding AS baskets_b
    FROM (
        SELECT a.item AS product_a, b.item AS product_b, count(*) AS baskets
        FROM contents AS a JOIN contents AS b ON a.basket = b.basket AND a.item < b.item
        GROUP BY ALL HAVING baskets >= 3)
    JOIN items AS a ON a.item = product_a JOIN items AS b ON b.item = product_b)"""

PRODUCT_PAIRS_SQL = f"""{_WITH_BASKETS}
SELECT product_a, product_b, baskets, baskets / baskets_a AS confidence_a,
    baskets / baskets_b AS confidence_b,
    confidence_a / (baskets_b / (SELECT max(basket) FROM contents)) AS lift
FROM pairs"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought in the same basket."""
    return baskets.frequent_sets(enrich_sales(spark, data_dir))


FREQUENT_SETS_SQL = f"""{_WITH_BASKETS}
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets
FROM (
    WITH RECURSIVE subsets AS (
        SELECT basket, [item] AS product_ids FROM contents
        UNION ALL
        SELECT basket, list_append(product_ids, item) FROM subsets JOIN contents USING (basket)
        WHERE item > product_ids[-1] AND len(product_ids) < 4)
    FROM subsets WHERE len(product_ids) > 1)
GROUP BY product_ids HAVING baskets >= 3 AND baskets * 5000 >= (SELECT max(basket) FROM contents)"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the co-purchase graph."""
    return stage_result(
        spark, lambda: baskets.find_affinity_groups(enrich_sales(spark, data_dir))
    )


AFFINITY_GROUPS_SQL = f"""{_WITH_BASKETS},
links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM pairs WHERE baskets * 20 >= least(baskets_a, baskets_b))
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM (
    WITH RECURSIVE reached AS (
        SELECT item AS product_id, item AS origin FROM items
        WHERE item NOT IN (SELECT one FROM links WHERE other < one)
        UNION
        SELECT other, origin FROM reached JOIN links ON one = product_id WHERE other > origin)
    FROM reached)
GROUP BY product_id"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per category, by month and overall."""
    return sketches.estimate_distinct_customers(enrich_sales(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of transaction value per category."""
    return sketches.estimate_amount_percentiles(enrich_sales(spark, data_dir))


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.2% of all sales, with estimated purchase counts."""
    return sketches.find_popular_products(enrich_sales(spark, data_dir))
