"""DuckDB SQL reference queries for the ``recommendations`` jobs."""

from tillroll.plans.inputs_sql import SALES_CTE


def _build_pairs_cte(item_col: str, source_table: str) -> str:
    """Build the item co-occurrence CTEs: ``owned``, ``buyers``, ``pairs`` and ``ranked``."""
    return f"""
    owned AS (
        SELECT DISTINCT customer_id, {item_col} AS item FROM {source_table}
        WHERE customer_id IS NOT NULL AND {item_col} IS NOT NULL
    ),
    buyers AS (SELECT item, count(*) AS n_buyers FROM owned GROUP BY item),
    pairs AS (
        SELECT a.item AS target, b.item, count(*) AS n_customers, min(customer_id) AS first_customer
        FROM owned a JOIN owned b USING (customer_id) WHERE a.item <> b.item GROUP BY ALL
    ),
    ranked AS (
        SELECT target, row_number() OVER (
                PARTITION BY target ORDER BY n_customers DESC, first_customer, item
            )::INT AS item_rank, item, n_customers
        FROM pairs QUALIFY item_rank <= 3
    )"""


LABEL_PAIRS_CTE = f"{SALES_CTE}, {_build_pairs_cte('product_name', 'product_sales')}"

_OFFERS_CTE = """
offers AS (
    SELECT customer_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item)::INT AS item_rank,
        item, score
    FROM (
        SELECT customer_id, pairs.item, sum(n_customers)::BIGINT AS score
        FROM owned JOIN pairs ON owned.item = pairs.target GROUP BY ALL
    ) ANTI JOIN owned USING (customer_id, item)
    QUALIFY item_rank <= 3
)"""

BOUGHT_TOGETHER_RECOMMENDATIONS = f"WITH {LABEL_PAIRS_CTE} SELECT * FROM ranked"

RECOMMEND_FOR_LABELS = f"""
WITH {LABEL_PAIRS_CTE}
SELECT * FROM ranked WHERE target IN ('Jacket (Streetwear)', 'Sneakers (Sport)', 'Dress (Casual)')
"""

DASHBOARD_RECOMMENDATIONS = f"""
WITH {SALES_CTE}, {_build_pairs_cte("product_name", "sales")}
SELECT buyers.item AS product_name, a.item AS item_1, a.n_customers AS n_1,
    b.item AS item_2, b.n_customers AS n_2, c.item AS item_3, c.n_customers AS n_3
FROM buyers
LEFT JOIN ranked a ON a.target = buyers.item AND a.item_rank = 1
LEFT JOIN ranked b ON b.target = buyers.item AND b.item_rank = 2
LEFT JOIN ranked c ON c.target = buyers.item AND c.item_rank = 3
"""

DISTINCT_PRODUCT_LABELS = f"""
WITH {SALES_CTE} SELECT DISTINCT product_name FROM sales WHERE product_name IS NOT NULL
"""

CUSTOMER_BASKETS = f"""
WITH {LABEL_PAIRS_CTE}
SELECT customer_id, list(item ORDER BY item) AS labels, count(*)::INT AS n_labels
FROM owned GROUP BY customer_id
"""

LABEL_PAIR_COUNTS = f"""
WITH {LABEL_PAIRS_CTE}
SELECT target AS item_a, item AS item_b, n_customers, first_customer FROM pairs WHERE target < item
"""

ASSOCIATION_RULES = f"""
WITH {LABEL_PAIRS_CTE}, baskets AS (SELECT count(DISTINCT customer_id) FROM owned)
SELECT target AS antecedent, pairs.item AS consequent, n_customers,
    n_customers / (FROM baskets) AS support, n_customers / a.n_buyers AS confidence,
    n_customers / a.n_buyers / (c.n_buyers / (FROM baskets)) AS lift
FROM pairs JOIN buyers a ON a.item = target JOIN buyers c ON c.item = pairs.item
"""

FREQUENT_LABEL_SETS = f"""
WITH RECURSIVE {LABEL_PAIRS_CTE},
baskets AS (SELECT count(DISTINCT customer_id) FROM owned),
held AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] AS items FROM owned
    UNION ALL
    SELECT customer_id, items || [item] FROM held JOIN owned USING (customer_id)
    WHERE item > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(5, 0.02 * (FROM baskets))
)
SELECT array_to_string(items, ' + ') AS label_set, len(items)::INT AS set_size,
    count(*) AS n_customers, count(*) / (FROM baskets) AS support
FROM held WHERE len(items) > 0 GROUP BY items
"""

NEXT_PURCHASE_TRANSITIONS = f"""
WITH {SALES_CTE},
visits AS (
    SELECT DISTINCT customer_id, product_name,
        dense_rank() OVER (PARTITION BY customer_id ORDER BY sale_date) AS visit
    FROM product_sales
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND sale_date IS NOT NULL
)
SELECT a.product_name AS from_item, b.product_name AS to_item, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.product_name) AS next_share
FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.visit + 1 = b.visit
GROUP BY 1, 2
"""

CUSTOMER_RECOMMENDATIONS = f"WITH {LABEL_PAIRS_CTE}, {_OFFERS_CTE} SELECT * FROM offers"

RECOMMENDATION_BACKTEST = f"""
WITH {SALES_CTE},
cutoff AS (SELECT max(sale_date) - 90 FROM lines),
earlier AS (SELECT * FROM product_sales WHERE sale_date <= (FROM cutoff)),
{_build_pairs_cte("product_name", "earlier")}, {_OFFERS_CTE},
later AS (
    SELECT customer_id, product_name AS item FROM product_sales SEMI JOIN owned USING (customer_id)
    WHERE sale_date > (FROM cutoff) AND product_name IS NOT NULL
    EXCEPT SELECT * FROM owned
),
tested AS (SELECT DISTINCT customer_id FROM later),
popular AS (
    SELECT * FROM (SELECT customer_id, unnest((SELECT list(item) FROM buyers)) AS item FROM tested)
    JOIN buyers USING (item) ANTI JOIN owned USING (customer_id, item)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n_buyers DESC, item) <= 3
),
hits (method, n_hits) AS (
    SELECT 'bought_together', count(DISTINCT customer_id)
    FROM offers JOIN later USING (customer_id, item)
    UNION ALL SELECT 'best_sellers', count(DISTINCT customer_id)
    FROM popular JOIN later USING (customer_id, item)
)
SELECT method, (SELECT count(*) FROM tested) AS n_tested, n_hits,
    n_hits / (SELECT nullif(count(*), 0) FROM tested) AS hit_rate
FROM hits
"""

PRODUCT_COMPANIONS = f"""
WITH {SALES_CTE}, {_build_pairs_cte("product_id", "product_sales")}
SELECT target AS product_id, item_rank, item AS companion_id, n_customers FROM ranked
"""

COPURCHASE_GROUPS = f"""
WITH RECURSIVE {_build_pairs_cte("product_id", "shop_transactions")},
links AS (
    SELECT target, pairs.item
    FROM pairs JOIN buyers a ON a.item = target JOIN buyers b ON b.item = pairs.item
    WHERE n_customers >= 3 AND 10 * n_customers >= a.n_buyers + b.n_buyers - n_customers
),
reached (product_id, target) AS (
    SELECT item, item FROM buyers
    UNION SELECT product_id, item FROM reached JOIN links USING (target)
)
SELECT product_id, min(target) AS group_id, count(*) OVER (PARTITION BY min(target)) AS group_size
FROM reached GROUP BY product_id
"""
