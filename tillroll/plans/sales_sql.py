"""DuckDB SQL equivalents of the ``sales`` jobs."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE, SALES_CTE, SCORED_REVIEWS_CTE

SALES_KPIS = f"""
WITH {SALES_CTE}
SELECT coalesce(sum(revenue), 0) AS total_revenue, count(*) AS total_orders,
    coalesce(sum(quantity), 0)::BIGINT AS items_sold, avg(revenue) AS avg_order_value
FROM sales
"""

SALES_OVERVIEW_REPORT = f"""
WITH {SALES_CTE},
best_city AS (
    SELECT city AS top_city, coalesce(sum(revenue), 0) AS top_city_revenue
    FROM sales WHERE city IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
),
best_persona AS (
    SELECT persona AS top_persona, coalesce(sum(revenue), 0) AS top_persona_revenue
    FROM sales WHERE persona IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
)
SELECT * FROM ({SALES_KPIS}) POSITIONAL JOIN best_city POSITIONAL JOIN best_persona
"""

DASHBOARD_OVERVIEW = f"""
WITH {SALES_CTE},
sections AS (
    SELECT CASE WHEN grouping(category) = 0 THEN 'category'
            WHEN grouping(sale_month) = 0 THEN 'month'
            WHEN grouping(city) = 0 THEN 'top_city' ELSE 'total' END AS section,
        coalesce(category, sale_month, city, if(section = 'total', 'all', NULL)) AS subject,
        count(*) AS n_orders, coalesce(sum(revenue), 0) AS total_revenue,
        avg(revenue) AS avg_order_value
    FROM sales GROUP BY GROUPING SETS ((), category, sale_month, city)
)
SELECT * FROM sections WHERE subject IS NOT NULL
QUALIFY section <> 'top_city'
    OR row_number() OVER (PARTITION BY section ORDER BY total_revenue DESC, subject) = 1
"""

REVENUE_BY_CATEGORY = f"""
WITH {SALES_CTE}
SELECT category, coalesce(sum(revenue), 0) AS total_revenue,
    row_number() OVER (ORDER BY total_revenue DESC, category)::INT AS revenue_rank
FROM sales WHERE category IS NOT NULL GROUP BY category
"""

CITY_CATEGORY_PIVOT = f"""
WITH {SALES_CTE}
SELECT city,
    sum(units) FILTER (category = 'Accessories')::BIGINT AS accessories,
    sum(units) FILTER (category = 'Activewear')::BIGINT AS activewear,
    sum(units) FILTER (category = 'Dress')::BIGINT AS dress,
    sum(units) FILTER (category = 'Jacket')::BIGINT AS jacket,
    sum(units) FILTER (category = 'Jeans')::BIGINT AS jeans,
    sum(units) FILTER (category = 'Sneakers')::BIGINT AS sneakers,
    sum(units) FILTER (category = 'T-Shirt')::BIGINT AS t_shirt,
    sum(units) FILTER (category NOT IN
        ('Accessories', 'Activewear', 'Dress', 'Jacket', 'Jeans', 'Sneakers', 'T-Shirt')
    )::BIGINT AS other_categories
FROM (SELECT city, category, coalesce(quantity, 0) AS units FROM sales)
WHERE city IS NOT NULL AND category IS NOT NULL GROUP BY city
"""

AGE_HISTOGRAM = """
WITH people AS (
    SELECT persona, age, min(age) OVER () AS youngest, max(age) OVER () AS oldest,
        youngest - if(youngest = oldest, 0.5, 0) AS low,
        oldest + if(youngest = oldest, 0.5, 0) - low AS width
    FROM shop_customers WHERE age IS NOT NULL AND persona IS NOT NULL
)
SELECT persona, bin_no::INT AS bin_no,
    low + width * (bin_no - 1) / 20 AS lower_edge, low + width * bin_no / 20 AS upper_edge,
    count(*) FILTER ((age - low) * 20 >= width * (bin_no - 1)
        AND ((age - low) * 20 < width * bin_no OR bin_no = 20)) AS n_customers
FROM (SELECT *, unnest(range(1, 21)) AS bin_no FROM people)
GROUP BY ALL
"""

MONTHLY_REVENUE = f"""
WITH {SALES_CTE}
SELECT sale_month, coalesce(sum(revenue), 0) AS total_revenue
FROM sales WHERE sale_month IS NOT NULL GROUP BY sale_month
"""

REVENUE_CUBE = f"""
WITH {SALES_CTE}
SELECT grouping(city, persona, category, sale_month)::INT AS rolled_up,
    city, persona, category, sale_month, count(*) AS n_orders,
    count(DISTINCT customer_id) AS n_buyers, coalesce(sum(quantity), 0)::BIGINT AS items_sold,
    coalesce(sum(revenue), 0) AS total_revenue
FROM sales GROUP BY CUBE (city, persona, category, sale_month) HAVING count(*) > 0
"""

SEASONAL_DEMAND_INDEX = f"""
WITH {SALES_CTE},
cells AS (
    SELECT city, month(sale_date)::INT AS month_no, category, sum(quantity)::BIGINT AS sold
    FROM sales
    WHERE city IS NOT NULL AND category IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM cells)) AS category
    FROM (SELECT DISTINCT city, month_no FROM cells)
),
shares AS (
    SELECT city, month_no, category, coalesce(sold, 0) AS units,
        units / sum(sold) OVER (PARTITION BY city, month_no) AS unit_share,
        sum(sold) OVER (PARTITION BY category) / sum(sold) OVER () AS usual_share
    FROM grid LEFT JOIN cells USING (city, month_no, category)
)
SELECT * EXCLUDE (usual_share), unit_share / usual_share AS demand_index FROM shares
"""

WEEKDAY_HOUR_PROFILE = f"""
WITH {ORDER_LINES_CTE},
timed AS (
    SELECT *, isodow(sale_date) - 1 AS weekday_no, try_cast(txn_time[1:2] AS INT) AS hour_no
    FROM lines WHERE regexp_full_match(txn_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')
),
week AS (SELECT (range // 24)::INT AS weekday_no, (range % 24)::INT AS hour_no FROM range(168))
SELECT week.weekday_no, week.hour_no, count(sale_date) AS n_orders,
    coalesce(sum(revenue), 0) AS total_revenue,
    n_orders / nullif(sum(n_orders) OVER (), 0) AS order_share
FROM week LEFT JOIN timed USING (weekday_no, hour_no) GROUP BY 1, 2
"""

PERSONA_DISCOUNT_PROFILE = f"""
WITH {SALES_CTE}
SELECT persona, category, count(*) AS n_orders,
    count(*) FILTER (discount_rate > 0) AS n_discounted, avg(discount_rate) AS avg_discount,
    coalesce(sum(revenue), 0) AS total_revenue,
    coalesce(sum(quantity * base_price::DECIMAL(38, 2) - revenue), 0) AS revenue_forgone
FROM sales WHERE persona IS NOT NULL AND category IS NOT NULL GROUP BY persona, category
"""

PRODUCT_SCORECARD = f"""
WITH {ORDER_LINES_CTE}, {SCORED_REVIEWS_CTE},
sold AS (
    SELECT product_id, category, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(revenue), 0) AS total_revenue, count(DISTINCT customer_id) AS n_buyers,
        if(category IS NULL, NULL,
            rank() OVER (PARTITION BY category ORDER BY total_revenue DESC)) AS category_rank
    FROM shop_products LEFT JOIN lines USING (product_id) GROUP BY product_id, category
),
moods AS (
    SELECT product_id, count(review_id) AS n_reviews,
        count(*) FILTER (sentiment_label = 'Negative') AS n_negative,
        avg(sentiment_score) AS avg_score, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM shop_products LEFT JOIN scored USING (product_id) GROUP BY product_id
)
SELECT * FROM sold JOIN moods USING (product_id)
"""
