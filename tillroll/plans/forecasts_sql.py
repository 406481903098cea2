"""DuckDB reference queries for the ``forecasts`` jobs that do not fit a model."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE, SALES_CTE


def _build_series_cte(key: str, source: str) -> str:
    """Build the CTEs that define ``series``, a gap-filled daily series per ``series_key``."""
    return f"""
    keyed AS (
        SELECT *, {key} AS series_key FROM {source}
        WHERE {key} IS NOT NULL AND sale_date IS NOT NULL
    ),
    calendar AS (
        SELECT series_key, max(sale_date) AS last_date,
            unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
        FROM keyed GROUP BY series_key
    ),
    series AS (
        SELECT c.series_key, day AS sale_date, last_date, count(transaction_id) = 0 AS is_filled,
            coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0) AS total_revenue
        FROM calendar c LEFT JOIN keyed k ON k.series_key = c.series_key AND k.sale_date = day
        GROUP BY c.series_key, day, last_date
    )"""


DAILY_REVENUE_SERIES = f"""
WITH {ORDER_LINES_CTE}, {_build_series_cte("'shop'", "lines")}
SELECT sale_date, total_revenue, is_filled FROM series
"""

PRODUCT_RECENT_HISTORY = f"""
WITH {ORDER_LINES_CTE}, {_build_series_cte("product_id", "lines")}
SELECT series_key AS product_id, sale_date, units, total_revenue
FROM series WHERE last_date - sale_date < 90
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH {SALES_CTE}, {_build_series_cte("category", "product_sales")},
compared AS (
    SELECT a.series_key AS category, a.sale_date, a.total_revenue,
        median(b.total_revenue::DECIMAL(30, 3)) AS usual
    FROM series a JOIN series b ON a.series_key = b.series_key
        AND isodow(a.sale_date) = isodow(b.sale_date) AND a.sale_date - b.sale_date BETWEEN 1 AND 56
    GROUP BY ALL HAVING count(*) = 8
)
SELECT category, sale_date, total_revenue, usual::DOUBLE AS baseline,
    if(total_revenue > usual, 'spike', 'drop') AS direction
FROM compared WHERE usual > 0 AND total_revenue NOT BETWEEN 0.5 * usual AND 1.5 * usual
"""
