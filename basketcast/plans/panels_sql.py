"""Reference SQL for the expected output of the panel jobs."""

from basketcast.plans import shared_sql as sql

WEEKLY_SALES = f"""
WITH {sql.SALES}
SELECT customer_id, product_id, week_start, sum(items) AS items, 1 AS target FROM sales GROUP BY 1, 2, 3
"""

ISO_WEEKLY_ORDERS = f"""
SELECT customer_id, product_id, isoyear(purchase_date)::INT AS year, week(purchase_date)::INT AS week,
       sum(items) AS items, min(purchase_date) AS first_purchase, (sum(items) > 0)::INT AS target
FROM purchases WHERE {sql.IS_COMPLETE} AND items >= 0 GROUP BY 1, 2, 3, 4
"""

DENSE_PANEL = f"""
WITH {sql.build_dense_panel_ctes()}, {sql.DIMENSIONS}
SELECT customer_id, product_id, week_start, target, {sql.ATTRIBUTES} FROM dense {sql.ATTRIBUTE_JOINS}
"""

ACTIVE_PANEL = f"""
WITH {sql.ACTIVE_PANEL}, {sql.DIMENSIONS}
SELECT customer_id, product_id, week_start, isoyear(week_start)::INT AS year, week(week_start)::INT AS week, target,
       {sql.ATTRIBUTES}
FROM active {sql.ATTRIBUTE_JOINS}
"""

NEXT_WEEK_CANDIDATES = f"""
WITH {sql.SALES}, {sql.DIMENSIONS}
SELECT customer_id, product_id, last_week + 7 AS week_start, last_week + 13 AS week_end, {sql.ATTRIBUTES}
FROM listed_customers, listed_products, (SELECT max(week_start) AS last_week FROM sales)
"""

SPLIT_PANEL = f"WITH {sql.ACTIVE_PANEL} SELECT * FROM active"

_IS_LATEST_BATCH = "coalesce(batch_no = (SELECT max(batch_no) FROM batches), false)"

MERGED_WEEKLY_SALES = f"""
WITH {sql.BATCHES}
SELECT customer_id, product_id, {sql.WEEK_START} AS week_start, sum(items) AS items,
       CASE WHEN bool_and(is_newest) THEN 'inserted' WHEN bool_or(is_newest) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM (SELECT *, {_IS_LATEST_BATCH} AS is_newest FROM transactions WHERE {sql.IS_SALE}) GROUP BY 1, 2, 3
"""

_MERGE_SNAPSHOTS = f"""
SELECT 0 AS version, * FROM transactions WHERE NOT {_IS_LATEST_BATCH} UNION ALL SELECT 1, * FROM transactions
"""

DENSE_PANEL_CHANGES = f"""
WITH {sql.BATCHES}, {sql.build_dense_panel_ctes(_MERGE_SNAPSHOTS)}
SELECT customer_id, product_id, week_start, later.target,
       CASE WHEN earlier.target IS NULL THEN 'inserted' ELSE 'relabelled' END AS merge_action
FROM (FROM dense WHERE version = 1) later
LEFT JOIN (FROM dense WHERE version = 0) earlier USING (customer_id, product_id, week_start)
WHERE later.target IS DISTINCT FROM earlier.target
"""
