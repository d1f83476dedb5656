"""Reference SQL for the expected output of the ingestion jobs."""

from basketcast.plans import shared_sql as sql

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           CASE WHEN column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric'
                WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS role,
           (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM {table}) - count(cell) FILTER (column_type <> 'DOUBLE' OR cell NOT LIKE '%nan')
               AS n_missing
    FROM (DESCRIBE {table})
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
        USING (column_name)
    GROUP BY column_name, column_type
    """ for table in ("purchases", "customers", "products"))

FIRST_LINES = f"""
SELECT row_number() OVER (ORDER BY purchase_date, order_id, customer_id, product_id, items)::INT AS row_no, *
FROM (SELECT * REPLACE ({sql.nan_to_null('items')} AS items) FROM purchases)
QUALIFY row_no <= 5
"""

CLEAN_SALES = f"WITH {sql.SALES} SELECT * FROM sales"

ALL_LINES = f"WITH {sql.BATCHES} SELECT * REPLACE ({sql.nan_to_null('items')} AS items) FROM transactions"

ENRICHED_LATEST_BATCH = f"""
WITH {sql.BATCHES}, {sql.DIMENSIONS}
SELECT batch_no, customer_id, product_id, purchase_date, {sql.WEEK_START} AS week_start, {sql.ATTRIBUTES}
FROM latest_batch {sql.ATTRIBUTE_JOINS}
"""

SUBMITTED_PAIRS = f"WITH {sql.SUBMITTED_PAIRS} SELECT * FROM submitted_pairs"

_UNKNOWN_CUSTOMER = "(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))"
_UNKNOWN_PRODUCT = (
    "(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))"
)

FAILED_HISTORY_CHECKS = f"""
WITH counts AS (
    SELECT count(*) AS n_rows,
           count(*) - count(customer_id) AS null_customer,
           count(*) - count(product_id) AS null_product,
           count(*) - count(order_id) AS null_order,
           count(*) - count(purchase_date) AS null_date,
           count(*) FILTER (isfinite(items) IS NOT TRUE) AS missing_items,
           count(*) FILTER (isfinite(items) AND items < 0) AS negative_items,
           count(*) FILTER (items = 0) AS zero_items,
           count(*) FILTER {_UNKNOWN_CUSTOMER} AS unknown_customer,
           count(*) FILTER {_UNKNOWN_PRODUCT} AS unknown_product,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_row
    FROM purchases)
SELECT check_name, n_rows, n_failed, n_failed = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)
"""

DELIVERY_QUALITY = f"""
WITH {sql.BATCHES},
main_weeks AS (
    SELECT file_name, {sql.WEEK_START} AS main_week FROM deliveries WHERE purchase_date IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, main_week) = 1)
SELECT file_name, batch_no, count(*) AS n_rows,
       count(*) FILTER (({sql.IS_COMPLETE}) IS NOT TRUE) AS n_incomplete,
       count(*) FILTER (isfinite(items) AND items < 0) AS n_returns,
       count(*) - count(DISTINCT (customer_id, product_id, order_id, purchase_date, items)) AS n_repeated,
       count(*) FILTER ({_UNKNOWN_CUSTOMER} OR {_UNKNOWN_PRODUCT}) AS n_unknown,
       main_week, count(*) FILTER (purchase_date < main_week) AS n_late
FROM deliveries LEFT JOIN main_weeks USING (file_name)
GROUP BY file_name, batch_no, main_week
"""

CALENDAR_PARTS = f"""
SELECT customer_id, product_id, order_id, purchase_date, (isodow(purchase_date) - 1)::INT AS dayofweek,
       month(purchase_date)::INT AS month, year(purchase_date)::INT AS year, week(purchase_date)::INT AS week,
       isoyear(purchase_date)::INT AS iso_year, {sql.WEEK_START} AS week_start
FROM purchases
"""

PRODUCT_NAMES = f"WITH {sql.PRODUCT_NAMES} SELECT * FROM product_names"

KEYS_BY_KIND = f"""
WITH {sql.SALES}
SELECT 'customer' AS kind, customer_id::VARCHAR AS key_value FROM customers
UNION SELECT 'product', product_id::VARCHAR FROM products
UNION SELECT 'buyer', customer_id::VARCHAR FROM sales
UNION SELECT 'sold_product', product_id::VARCHAR FROM sales
UNION SELECT 'week', week_start::VARCHAR FROM sales
"""
