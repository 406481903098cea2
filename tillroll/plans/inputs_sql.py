"""Shared DuckDB SQL common table expressions (CTEs) used by the other ``*_sql`` modules."""

ORDER_LINES_CTE = r"""
lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND txn_date >= '0001'
            THEN try_cast(txn_date AS DATE) END AS sale_date,
        strftime(sale_date, '%Y-%m') AS sale_month,
        nullif(regexp_extract(trim(replace(discount_applied, '%', ''), ' '),
            '^-?[0-9]+(\.[0-9]+)?$'), '') AS discount_digits,
        discount_digits::DOUBLE / 100 AS discount_rate,
        quantity * total_amount_paid::DECIMAL(38, 2) AS revenue
    FROM shop_transactions
)"""

SALES_CTE = f"""{ORDER_LINES_CTE},
product_sales AS (
    SELECT *, category || ' (' || style_tag || ')' AS product_name
    FROM lines JOIN shop_products USING (product_id)
),
sales AS (SELECT * FROM product_sales JOIN shop_customers USING (customer_id))"""

# DuckDB's lower() does not handle the Greek word-final sigma, so it is substituted explicitly.
WORDS_CTE = r"""
worded AS (
    SELECT review_id, regexp_extract_all(
        regexp_replace(
            lower(regexp_replace(review_text, '([\p{Lu}\p{Ll}])Σ(\PL|$)', '\1ς\2', 'g')),
            '[^\pL\pN_\s\x0B\x1C-\x1F\x85\pZ]', '', 'g'),
        '[\pL\pN_]+') AS tokens
    FROM (SELECT DISTINCT review_id, review_text FROM shop_reviews)
),
words AS (
    SELECT review_id, unnest(tokens) AS word, generate_subscripts(tokens, 1)::INT - 1 AS pos
    FROM worded
),
bigrams AS (
    SELECT a.review_id, a.pos, a.word || ' ' || b.word AS bigram
    FROM words a JOIN words b ON a.review_id = b.review_id AND a.pos + 1 = b.pos
)"""

SCORED_REVIEWS_CTE = f"""{WORDS_CTE},
hits AS (
    SELECT * FROM words JOIN sentiment_lexicon USING (word)
    WHERE kind = 'negator' OR weight IS NOT NULL
),
opinions AS (
    SELECT p.review_id, count(*) AS n_polar, sum(greatest(-1, least(1,
        p.weight * coalesce(i.weight, 1) * if(n.word IS NULL, 1.0, -0.5)))) AS total
    FROM hits p
    LEFT JOIN hits i ON i.review_id = p.review_id AND i.kind = 'intensifier' AND i.pos = p.pos - 1
    LEFT JOIN hits n
        ON n.review_id = p.review_id AND n.kind = 'negator' AND n.pos = coalesce(i.pos, p.pos) - 1
    WHERE p.kind = 'polar'
    GROUP BY ALL
),
scored AS (
    SELECT r.*, coalesce(o.n_polar, 0)::INT AS n_polar,
        coalesce(total::DOUBLE / o.n_polar, 0) AS sentiment_score,
        CASE WHEN total > 0.1 * o.n_polar THEN 'Positive'
            WHEN total < -0.1 * o.n_polar THEN 'Negative' ELSE 'Neutral' END AS sentiment_label
    FROM shop_reviews r LEFT JOIN opinions o USING (review_id)
)"""
