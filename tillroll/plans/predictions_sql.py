"""DuckDB SQL reference queries for the observed values returned by the ``predictions`` jobs."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE

CHURN_ACTUALS = f"""
WITH {ORDER_LINES_CTE}, aged AS (SELECT *, max(sale_date) OVER () - 150 - sale_date AS age FROM lines)
SELECT customer_id, min(age) FILTER (age >= 0) AS recency, min(age) >= 0 AS churned
FROM aged WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(age) >= 0
"""

SPEND_ACTUALS = f"""
WITH {ORDER_LINES_CTE}, aged AS (SELECT *, max(sale_date) OVER () - 90 - sale_date AS age FROM lines)
SELECT customer_id, coalesce(sum(revenue) FILTER (age BETWEEN 0 AND 89), 0) AS previous_spend,
    coalesce(sum(revenue) FILTER (age < 0), 0) AS actual_spend
FROM aged WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(age) >= 0
"""

DEMAND_ACTUALS = f"""
WITH {ORDER_LINES_CTE}, aged AS (SELECT *, max(sale_date) OVER () - 30 - sale_date AS age FROM lines)
SELECT product_id, coalesce(sum(quantity) FILTER (age BETWEEN 0 AND 29), 0) AS previous_units,
    coalesce(sum(quantity) FILTER (age < 0), 0) AS actual_units
FROM aged WHERE product_id IS NOT NULL GROUP BY product_id HAVING max(age) >= 0
"""

REVIEW_RATINGS = "SELECT DISTINCT review_id, rating FROM shop_reviews"

BUYER_PERSONAS = """
SELECT customer_id, persona FROM shop_customers SEMI JOIN shop_transactions USING (customer_id)
"""
