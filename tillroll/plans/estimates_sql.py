"""DuckDB reference queries for the exact metrics that the ``estimates`` jobs approximate."""

from tillroll.plans.inputs_sql import SALES_CTE
from tillroll.plans.recommendations_sql import LABEL_PAIRS_CTE
from tillroll.plans.reviews_sql import REVIEW_BIGRAMS

DISTINCT_BUYERS = f"""
WITH {SALES_CTE}
SELECT category, coalesce(sale_month, 'all') AS sale_month, count(*) AS n_orders,
    count(DISTINCT customer_id) AS n_buyers
FROM product_sales WHERE customer_id IS NOT NULL AND category IS NOT NULL AND sale_date IS NOT NULL
GROUP BY category, ROLLUP (product_sales.sale_month)
"""

ORDER_VALUES = f"""
WITH {SALES_CTE}
SELECT city, category, count(*) AS n_orders, list(revenue::DOUBLE) AS order_values
FROM sales WHERE city IS NOT NULL AND category IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
"""

PHRASE_COUNTS = f"SELECT bigram, count(*) AS n FROM ({REVIEW_BIGRAMS}) GROUP BY bigram"

AUDIENCE_OVERLAP = f"""
WITH {LABEL_PAIRS_CTE}
SELECT a.item AS item_a, b.item AS item_b, coalesce(n_customers, 0) AS n_both,
    a.n_buyers + b.n_buyers - n_both AS n_either
FROM buyers a JOIN buyers b ON a.item < b.item
LEFT JOIN pairs ON pairs.target = a.item AND pairs.item = b.item
"""
