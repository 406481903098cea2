"""DuckDB SQL reference queries for the ``reviews`` jobs that do not train a model."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE, SCORED_REVIEWS_CTE, WORDS_CTE

PRODUCT_REVIEWS_CTE = f"""{SCORED_REVIEWS_CTE},
product_reviews AS (SELECT * FROM scored JOIN shop_products USING (product_id))"""

_COMPLAINTS_CTE = """
complaints AS (
    SELECT category, row_number() OVER (
            PARTITION BY category ORDER BY count(*) DESC, min([review_id, pos])
        )::INT AS phrase_rank, bigram, count(*) AS n
    FROM product_reviews JOIN bigrams USING (review_id)
    WHERE sentiment_label = 'Negative' AND category IS NOT NULL
    GROUP BY category, bigram QUALIFY phrase_rank <= 5
)"""

_SATISFACTION_CTE = """
satisfaction AS (
    SELECT category,
        count(*) FILTER (sentiment_label = 'Positive') AS n_positive,
        count(*) FILTER (sentiment_label = 'Neutral') AS n_neutral,
        count(*) FILTER (sentiment_label = 'Negative') AS n_negative,
        avg(sentiment_score) AS avg_score,
        round(((avg_score + 1) * 50)::DECIMAL(18, 10), 1)::DOUBLE AS satisfaction_pct,
        row_number() OVER (ORDER BY round(avg_score, 11) DESC, category)::INT AS satisfaction_rank
    FROM product_reviews WHERE category IS NOT NULL GROUP BY category
)"""

REVIEW_ANALYSIS_REPORT = f"""
WITH {PRODUCT_REVIEWS_CTE}, {_COMPLAINTS_CTE}, {_SATISFACTION_CTE}
SELECT 'complaint' AS section, category AS subject, phrase_rank AS place, bigram AS phrase, n,
    NULL::DOUBLE AS satisfaction_pct
FROM complaints WHERE category IN ('Jacket', 'Dress')
UNION ALL
SELECT 'sentiment', sentiment_label, 1, NULL, count(*), NULL
FROM product_reviews GROUP BY sentiment_label
UNION ALL
SELECT 'satisfaction', category, 1, NULL, n_positive + n_neutral + n_negative, satisfaction_pct
FROM satisfaction
"""

REVIEW_BIGRAMS = f"WITH {WORDS_CTE} SELECT bigrams.* FROM shop_reviews JOIN bigrams USING (review_id)"

REVIEW_SENTIMENT = f"""
WITH {SCORED_REVIEWS_CTE} SELECT review_id, n_polar, sentiment_score, sentiment_label FROM scored
"""

SENTIMENT_COUNTS = f"""
WITH {PRODUCT_REVIEWS_CTE} SELECT sentiment_label, count(*) AS n FROM product_reviews GROUP BY ALL
"""

NEGATIVE_REVIEWS = f"""
WITH {PRODUCT_REVIEWS_CTE}
SELECT review_id, product_id, category, style_tag, rating, sentiment_score, review_text
FROM product_reviews WHERE sentiment_label = 'Negative'
"""

CATEGORY_SATISFACTION = (
    f"WITH {PRODUCT_REVIEWS_CTE}, {_SATISFACTION_CTE} SELECT * FROM satisfaction"
)

TOP_COMPLAINTS = (
    f"WITH {PRODUCT_REVIEWS_CTE}, {_COMPLAINTS_CTE} SELECT * FROM complaints"
)

PRODUCT_COMPLAINT_SIGNALS = f"""
WITH {SCORED_REVIEWS_CTE},
complaints AS (
    SELECT review_id, product_id, count(*) OVER (PARTITION BY product_id) AS n_complaints,
        count(*) OVER () AS n_all
    FROM scored WHERE sentiment_label = 'Negative' AND product_id IS NOT NULL
    GROUP BY review_id, product_id
),
mentions AS (
    SELECT product_id, bigram, n_complaints, n_all, count(DISTINCT review_id) AS n_mentions,
        sum(n_mentions) OVER (PARTITION BY bigram) AS n_anywhere
    FROM complaints JOIN bigrams USING (review_id) GROUP BY 1, 2, 3, 4
)
SELECT product_id, bigram, n_mentions, n_complaints,
    (n_mentions / n_complaints) / (n_anywhere / n_all) AS lift
FROM mentions WHERE n_mentions >= 3 AND n_mentions * n_all >= 2 * n_complaints * n_anywhere
"""

SENTIMENT_RATING_AGREEMENT = f"""
WITH {SCORED_REVIEWS_CTE},
grid AS (
    SELECT range::INT AS rating, unnest(['Positive', 'Neutral', 'Negative']) AS sentiment_label
    FROM range(1, 6)
)
SELECT rating, sentiment_label, count(review_id) AS n_reviews,
    n_reviews / nullif(sum(n_reviews) OVER (PARTITION BY rating), 0) AS rating_share,
    avg(sentiment_score) AS avg_score
FROM grid LEFT JOIN scored USING (rating, sentiment_label) GROUP BY rating, sentiment_label
"""

MONTHLY_SATISFACTION = f"""
WITH {ORDER_LINES_CTE}, {PRODUCT_REVIEWS_CTE},
purchases AS (
    SELECT transaction_id, date_trunc('month', sale_date) AS bought FROM lines
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
months AS (
    SELECT category, bought, count(*) AS n_reviews,
        avg((sentiment_label = 'Negative')::INT) AS negative_share,
        (avg(sentiment_score) + 1) * 50 AS satisfaction_pct
    FROM product_reviews JOIN purchases USING (transaction_id)
    WHERE category IS NOT NULL AND bought IS NOT NULL GROUP BY category, bought
)
SELECT m.category, strftime(m.bought, '%Y-%m') AS sale_month, m.n_reviews, m.negative_share,
    m.satisfaction_pct, p.satisfaction_pct AS previous_pct
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.bought + INTERVAL 1 MONTH = m.bought
"""
