"""DuckDB reference queries for the ``generation`` jobs' sampling populations and probabilities."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE, SALES_CTE

KEEP_PROBABILITIES = f"""
WITH {ORDER_LINES_CTE},
copies AS (SELECT *, count(*) AS n_copies, month(sale_date) AS m FROM lines GROUP BY ALL)
SELECT transaction_id, loaded_at, n_copies, coalesce(product(keep_rate), 1) AS chance
FROM copies LEFT JOIN shop_products p USING (product_id)
LEFT JOIN shop_customers c USING (customer_id)
LEFT JOIN season_rules r ON r.category = p.category
    AND (r.style_tag IS NULL OR r.style_tag = p.style_tag) AND (r.city IS NULL OR r.city = c.city)
    AND (m - first_month + 12) % 12 <= (last_month - first_month + 12) % 12
GROUP BY ALL
"""

PRODUCTS_BOUGHT = f"""
WITH {SALES_CTE} SELECT DISTINCT customer_id, product_id, persona, base_price FROM sales
"""
