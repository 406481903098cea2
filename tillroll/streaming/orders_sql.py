"""DuckDB SQL equivalents of the ``orders`` streaming outputs once all input is processed."""

from tillroll.plans.customers_sql import BUYERS_CTE
from tillroll.plans.inputs_sql import ORDER_LINES_CTE, SALES_CTE
from tillroll.plans.recommendations_sql import LABEL_PAIR_COUNTS

STREAM_TRANSACTION_INGEST = f"""
WITH {ORDER_LINES_CTE}
SELECT DISTINCT transaction_id, loaded_at, customer_id, product_id, sale_date, discount_rate,
    revenue AS total_revenue,
    CASE WHEN sale_date IS NULL THEN 'bad_date' WHEN revenue IS NULL THEN 'no_revenue'
        WHEN discount_applied IS NOT NULL AND discount_rate IS NULL THEN 'bad_discount'
        ELSE 'ok' END AS status
FROM lines
"""

STREAM_DAILY_REVENUE = f"""
WITH {ORDER_LINES_CTE}
SELECT sale_date, count(*) AS n_orders, coalesce(sum(revenue), 0) AS total_revenue,
    count(*) FILTER (is_late) AS n_late, coalesce(sum(revenue) FILTER (is_late), 0) AS late_revenue
FROM (SELECT *, loaded_at::DATE - sale_date > 1 AS is_late FROM lines)
WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

STREAM_RFM_FEATURES = f"WITH {BUYERS_CTE} SELECT * FROM buyers"

STREAM_CITY_KPIS = f"""
WITH {SALES_CTE}
SELECT city, category, count(*) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS items_sold,
    coalesce(sum(revenue), 0) AS total_revenue, avg(revenue) AS avg_order_value,
    max(loaded_at) AS last_loaded_at
FROM sales WHERE city IS NOT NULL AND category IS NOT NULL GROUP BY city, category
"""

STREAM_PAIR_COUNTS = f"SELECT item_a, item_b, n_customers FROM ({LABEL_PAIR_COUNTS})"
