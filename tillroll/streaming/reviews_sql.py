"""DuckDB reference queries for the output of the ``reviews`` streams after processing all input."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE
from tillroll.plans.reviews_sql import PRODUCT_REVIEWS_CTE

STREAM_COMPLAINT_ALERTS = f"""
WITH {PRODUCT_REVIEWS_CTE}
SELECT product_id, category, count(*) AS n_reviews,
    count(*) FILTER (sentiment_label = 'Negative') AS n_negative,
    (avg(sentiment_score) + 1) * 50 AS satisfaction_pct
FROM (SELECT DISTINCT * FROM product_reviews)
GROUP BY product_id, category HAVING n_reviews >= 10 AND 3 * n_negative >= n_reviews
"""

STREAM_VERIFIED_REVIEWS = f"""
WITH {ORDER_LINES_CTE}
SELECT review_id, transaction_id, product_id, rating, customer_id, sale_date
FROM shop_reviews JOIN lines USING (transaction_id, product_id)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
"""
