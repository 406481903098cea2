"""DuckDB reference queries for the ``customers`` jobs that do not fit a model."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE, SALES_CTE, SCORED_REVIEWS_CTE

BUYERS_CTE = f"""{ORDER_LINES_CTE},
buyers AS (
    SELECT customer_id, max(sale_date) AS last_date,
        ((SELECT max(sale_date) FROM lines) - max(sale_date))::INT AS recency,
        count(*) AS frequency, coalesce(sum(revenue), 0) AS monetary,
        avg(discount_rate) AS avg_discount
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

RFM_FEATURES = f"WITH {BUYERS_CTE} SELECT * EXCLUDE (last_date) FROM buyers"

RFM_WITH_DEMOGRAPHICS = f"""
WITH {BUYERS_CTE}
SELECT buyers.* EXCLUDE (last_date), age, persona
FROM buyers JOIN shop_customers USING (customer_id)
"""

_Z_SCORES = ",".join(
    f"""
    if(stddev_pop({name}) OVER () < 1e-12, 0,
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS z_{name}"""
    for name in ("recency", "frequency", "monetary", "avg_discount", "age")
)

STANDARDIZED_FEATURES = f"""
SELECT customer_id, persona, {_Z_SCORES}
FROM ({RFM_WITH_DEMOGRAPHICS})
WHERE recency IS NOT NULL AND avg_discount IS NOT NULL AND age IS NOT NULL
"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {ORDER_LINES_CTE},
counted_in AS (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', sale_date),
        (SELECT max(sale_date) FROM lines), INTERVAL 1 MONTH))) AS as_of
    FROM lines WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT customer_id, as_of, (as_of - max(sale_date))::INT AS recency, count(*) AS frequency,
    coalesce(sum(revenue), 0) AS monetary, avg(discount_rate) AS avg_discount
FROM counted_in GROUP BY customer_id, as_of
"""

RFM_QUINTILE_SCORES = f"""
WITH {BUYERS_CTE}
SELECT *, concat(r_score, f_score, m_score) AS rfm_code FROM (
    SELECT customer_id,
        (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM buyers WHERE recency IS NOT NULL
)
"""

COHORT_RETENTION = f"""
WITH {ORDER_LINES_CTE},
visits AS (
    SELECT *, strftime(first_day, '%Y-%m') AS cohort_month,
        date_diff('month', first_day, sale_date) AS months_since
    FROM (
        SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_day,
            max(sale_date) OVER () AS final_day
        FROM lines WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    )
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, max(date_diff('month', first_day, final_day)))) AS months_since
    FROM visits GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention,
    coalesce(sum(revenue), 0) AS total_revenue
FROM grid LEFT JOIN visits USING (cohort_month, months_since) GROUP BY 1, 2, 3
"""

CUSTOMER_OVERVIEW = f"""
WITH {SALES_CTE}, {SCORED_REVIEWS_CTE},
purchases AS (
    SELECT customer_id, city, persona, count(transaction_id) AS n_orders,
        coalesce(sum(revenue), 0) AS total_revenue, max(sale_date) AS last_date
    FROM shop_customers LEFT JOIN lines USING (customer_id) GROUP BY 1, 2, 3
),
favourites AS (
    SELECT customer_id, category AS favourite_category
    FROM product_sales WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY coalesce(sum(revenue), 0) DESC, category) = 1
),
own_reviews AS (
    SELECT DISTINCT customer_id, review_id, sentiment_score, sentiment_label
    FROM lines JOIN scored USING (transaction_id)
)
SELECT purchases.*, favourite_category, count(review_id) AS n_reviews,
    count(*) FILTER (sentiment_label = 'Negative') AS n_negative, avg(sentiment_score) AS avg_score
FROM purchases LEFT JOIN favourites USING (customer_id) LEFT JOIN own_reviews USING (customer_id)
GROUP BY ALL
"""

SHOPPING_SESSIONS = f"""
WITH {ORDER_LINES_CTE},
timed AS (
    SELECT *, sale_date + try_cast(txn_time AS TIME) AS moment FROM lines
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
        AND regexp_full_match(txn_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
paused AS (
    SELECT *, date_diff('second', lag(moment) OVER in_order, moment) AS pause FROM timed
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY moment)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER so_far AS session_no FROM paused
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY moment)
)
SELECT customer_id, session_no, min(moment) AS started_at, max(moment) AS ended_at,
    count(*) AS n_orders, count(DISTINCT product_id) AS n_products,
    coalesce(sum(revenue), 0) AS total_revenue, max(pause) FILTER (pause > 1800) AS gap_seconds
FROM numbered GROUP BY customer_id, session_no
"""
