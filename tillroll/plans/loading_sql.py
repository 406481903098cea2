"""DuckDB SQL reference queries for the ``loading`` jobs."""

from tillroll.plans.inputs_sql import ORDER_LINES_CTE, SALES_CTE
from tillroll.sources.csv_files import LAYOUTS
from tillroll.sources.schemas import SCHEMAS, SHOP_TABLES, TEXT

_FIELDS_CTE = r"""
split AS (
    SELECT line_id, folder, file_name, regexp_replace(line_text, '\r$', '') AS line,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM outlet_csv_lines
)"""

_DECLARED_FIELDS = ",\n".join(
    f"('{file_name}', '{layout.header}', {position}, '{column.name}', '{column.dataType.typeName()}')"
    for file_name, layout in LAYOUTS.items()
    for position, column in enumerate(layout.schema, start=1)
)

_VALIDATED_LINES_CTE = rf"""{_FIELDS_CTE},
declared (file_name, header, place, name, kind) AS (VALUES {_DECLARED_FIELDS}),
cells AS (
    SELECT split.*, fields[place] AS v, v = '' OR CASE
        WHEN kind = 'long'
            THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN kind = 'integer'
            THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INT) IS NOT NULL
        WHEN kind = 'decimal' THEN regexp_full_match(v, '-?[0-9]{{1,16}}(\.[0-9][0-9]?)?')
        WHEN name = 'txn_date' THEN regexp_full_match(v, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')
            AND v >= '0001' AND try_cast(v AS DATE) IS NOT NULL
        WHEN name = 'discount_applied'
            THEN regexp_full_match(replace(v, '%', ''), ' *-?[0-9]+(\.[0-9]+)? *')
        ELSE true END AS fits
    FROM split JOIN declared USING (file_name)
    WHERE line NOT IN ('', header)
),
judged AS (
    SELECT line_id, folder, file_name, line,
        CASE WHEN len(fields) IS DISTINCT FROM count(*) THEN 'layout'
            WHEN NOT bool_and(fits) THEN 'value' END AS problem,
        if(problem IS NULL, [nullif(x, '') FOR x IN fields], NULL) AS f
    FROM cells GROUP BY line_id, folder, file_name, line, fields
)"""

_SELECTED_FILES_CTE = f"""{_VALIDATED_LINES_CTE},
chosen AS (
    SELECT file_name, if(bool_or(folder = 'data'), 'data', '.') AS folder FROM split
    WHERE folder IN ('data', '.') AND file_name IN (SELECT file_name FROM declared)
    GROUP BY file_name
)"""

DATASET_LOAD = f"""
WITH {_SELECTED_FILES_CTE}
SELECT file_name, folder, count(line) - count(problem) AS n_loaded, count(problem) AS n_rejected,
    if(file_name = 'transactions.csv',
        coalesce(sum(f[6]::INT * f[7]::DECIMAL(38, 2)), 0), NULL) AS total_revenue
FROM chosen LEFT JOIN judged USING (file_name, folder)
GROUP BY file_name, folder
"""

CSV_SALES_REPORT = f"""
WITH {_SELECTED_FILES_CTE},
loaded AS MATERIALIZED (
    SELECT file_name, f FROM chosen JOIN judged USING (file_name, folder) WHERE problem IS NULL
),
buyers AS (
    SELECT f[1]::BIGINT AS id FROM loaded WHERE file_name = 'customers.csv'
    GROUP BY id HAVING count(DISTINCT (f[2]::INT, f[3:5])) = 1
),
goods AS (
    SELECT f[1]::BIGINT AS id, min(f[2]) AS category FROM loaded WHERE file_name = 'products.csv'
    GROUP BY id HAVING count(DISTINCT (f[2:3], f[4]::DECIMAL(18, 2))) = 1
)
SELECT CASE WHEN buyers.id IS NULL THEN 'unknown_customer'
        WHEN goods.id IS NULL THEN 'unknown_product' ELSE 'sale' END AS status,
    category, f[4][:7] AS sale_month, count(*) AS n_orders,
    count(DISTINCT f[2]::BIGINT) AS n_buyers, coalesce(sum(f[6]::INT), 0) AS items_sold,
    coalesce(sum(f[6]::INT * f[7]::DECIMAL(38, 2)), 0) AS total_revenue
FROM (FROM loaded WHERE file_name = 'transactions.csv')
LEFT JOIN buyers ON buyers.id = f[2]::BIGINT LEFT JOIN goods ON goods.id = f[3]::BIGINT
GROUP BY ALL
"""

CSV_TRANSACTIONS_INGEST = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT f[1]::BIGINT AS transaction_id, f[2]::BIGINT AS customer_id, f[3]::BIGINT AS product_id,
    f[4]::DATE AS sale_date, f[5] AS txn_time, f[6]::INT AS quantity,
    f[7]::DECIMAL(18, 2) AS total_amount_paid,
    replace(f[8], '%', '')::DOUBLE / 100 AS discount_rate,
    problem, if(problem IS NULL, NULL, line) AS raw_line
FROM judged WHERE folder = 'data' AND file_name = 'transactions.csv'
"""

CSV_TYPE_INFERENCE = rf"""
WITH {_FIELDS_CTE},
headers AS (
    SELECT * FROM split QUALIFY line_id = min(line_id) OVER (PARTITION BY folder, file_name)
),
cells AS (
    SELECT h.folder, h.file_name, column_no::INT AS column_no, h.fields[column_no] AS column_name,
        s.fields[column_no] AS v
    FROM (SELECT *, generate_subscripts(fields, 1) AS column_no FROM headers WHERE line <> '') h
    LEFT JOIN split s ON s.folder = h.folder AND s.file_name = h.file_name
        AND s.line NOT IN ('', h.line) AND len(s.fields) = len(h.fields)
)
SELECT folder, file_name, column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) FILTER (v <> '') THEN 'integer'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) FILTER (v <> '') THEN 'float'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (v <> '') AS n_values, count(*) FILTER (v = '') AS n_empty
FROM cells GROUP BY ALL
"""

CSV_EXPORT = "\nUNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS n_rows,
        count(v) AS n_filled, count(DISTINCT v) AS n_distinct,
        if({column.dataType == TEXT}, coalesce(sum(length(v)), 0), NULL)::BIGINT AS n_chars
    FROM (SELECT nullif({column.name}::VARCHAR, '') AS v FROM {table})"""
    for table in SHOP_TABLES
    for column in SCHEMAS[table]
)

CLEAN_TRANSACTIONS = f"""
WITH {ORDER_LINES_CTE}
SELECT transaction_id, customer_id, product_id, sale_date, quantity, total_amount_paid,
    discount_rate, revenue AS total_revenue,
    (txn_date IS NOT NULL AND sale_date IS NULL)
        OR (discount_applied IS NOT NULL AND discount_rate IS NULL) AS is_malformed
FROM lines
"""

SALES_MASTER = f"""
WITH {SALES_CTE}
SELECT transaction_id, customer_id, product_id, sale_date, txn_time, quantity, total_amount_paid,
    discount_rate, revenue AS total_revenue, age, gender, city, persona,
    category, style_tag, base_price, product_name
FROM sales
"""

TRANSACTIONS_UPSERT = """
SELECT DISTINCT *, min(loaded_at) OVER (PARTITION BY transaction_id) AS first_loaded_at
FROM shop_transactions
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY transaction_id)
"""

TABLE_ROW_COUNTS = f"""
WITH {SALES_CTE}
SELECT 'shop_customers' AS table_name, count(*) AS n_rows FROM shop_customers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_transactions', count(*) FROM shop_transactions
UNION ALL SELECT 'shop_reviews', count(*) FROM shop_reviews
UNION ALL SELECT 'sales_master', count(*) FROM sales
UNION ALL SELECT 'transactions_with_products', count(*) FROM product_sales
UNION ALL SELECT 'reviews_with_products', count(*)
    FROM shop_reviews JOIN shop_products USING (product_id)
"""

DATA_QUALITY_REPORT = f"""
WITH {ORDER_LINES_CTE},
passed (table_name, n_rows, checks) AS (
    SELECT 'shop_transactions', count(*), MAP {{
        'repeated_id': count(DISTINCT transaction_id),
        'unknown_customer':
            count(*) FILTER (customer_id IN (SELECT customer_id FROM shop_customers)),
        'unknown_product': count(*) FILTER (product_id IN (SELECT product_id FROM shop_products)),
        'bad_date': count(sale_date),
        'bad_discount': count(discount_rate),
        'bad_quantity': count(*) FILTER (quantity >= 1),
        'bad_amount': count(*) FILTER (total_amount_paid > 0)
    }} FROM lines
    UNION ALL SELECT 'shop_reviews', count(*), MAP {{
        'repeated_id': count(DISTINCT review_id),
        'unknown_transaction':
            count(*) FILTER (transaction_id IN (SELECT transaction_id FROM shop_transactions)),
        'unknown_product': count(*) FILTER (product_id IN (SELECT product_id FROM shop_products)),
        'bad_rating': count(*) FILTER (rating BETWEEN 1 AND 5)
    }} FROM shop_reviews
    UNION ALL SELECT 'shop_customers', count(*),
        MAP {{'bad_age': count(*) FILTER (age BETWEEN 18 AND 69)}} FROM shop_customers
    UNION ALL SELECT 'shop_products', count(*),
        MAP {{'no_label': count(category || style_tag)}} FROM shop_products
)
SELECT table_name, unnest(map_keys(checks)) AS check_name, n_rows,
    n_rows - unnest(map_values(checks)) AS n_failed
FROM passed
"""

DENSE_TRANSACTION_NUMBERS = f"""
WITH {ORDER_LINES_CTE}
SELECT row_number() OVER (ORDER BY sale_date, txn_time NULLS LAST, transaction_id, loaded_at)
        AS line_number,
    transaction_id, sale_date, txn_time, loaded_at
FROM lines WHERE sale_date IS NOT NULL
"""

DISCOUNTED_PRICE_AUDIT = f"""
WITH {SALES_CTE}
SELECT transaction_id, loaded_at, product_id, total_amount_paid,
    round(base_price * (100 - discount_digits::DECIMAL(30, 12)) * 0.01, 2) AS expected_price,
    total_amount_paid - expected_price AS price_gap, quantity * price_gap AS revenue_gap
FROM product_sales WHERE price_gap <> 0
"""
