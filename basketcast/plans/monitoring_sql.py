"""Reference SQL for the expected output of the monitoring jobs."""

from basketcast.plans import shared_sql as sql

_IS_POSITIVE_QUANTITY = "isfinite(items) AND items > 0"

DRIFT_CHECK_COLUMNS = f"""
count(*) FILTER ({_IS_POSITIVE_QUANTITY}) AS n_rows, {sql.BASELINE_MEAN} AS old_mean, avg(items) FILTER ({_IS_POSITIVE_QUANTITY}) AS new_mean,
abs(new_mean - {sql.BASELINE_MEAN}) AS delta,
{sql.BASELINE_MEAN} IS NULL OR coalesce(abs(new_mean - {sql.BASELINE_MEAN}) > 0.1, false) AS drift
"""

MEAN_DRIFT = f"""
WITH {sql.BATCHES}
SELECT 'history' AS scope, {DRIFT_CHECK_COLUMNS} FROM purchases
UNION ALL SELECT 'latest_batch', {DRIFT_CHECK_COLUMNS} FROM latest_batch
"""

QUANTITY_DRIFT = f"""
WITH {sql.BATCHES}, quantities AS (SELECT batch_no, items FROM transactions WHERE {_IS_POSITIVE_QUANTITY}),
shares AS (
    SELECT batch_no, v, avg((items <= v)::INT) AS at_most
    FROM quantities, (SELECT DISTINCT items AS v FROM quantities) GROUP BY 1, 2),
distances AS (
    SELECT batch.batch_no, max(abs(batch.at_most - history.at_most)) AS ks_distance
    FROM shares batch JOIN shares history ON history.v = batch.v AND history.batch_no IS NULL GROUP BY 1)
SELECT batch_no, count(*) AS n_rows, avg(items) AS mean_items, stddev_pop(items) AS stddev_items,
       median(items) AS median_items, max(ks_distance) AS ks_distance
FROM quantities LEFT JOIN distances USING (batch_no) WHERE batch_no IS NOT NULL GROUP BY 1
"""

CATEGORICAL_DRIFT = f"""
WITH {sql.BATCHES}, {sql.DIMENSIONS},
cells AS (
    SELECT batch_no, unnest(['customer_type', 'brand', 'category', 'package']) AS attribute,
           unnest([customer_type, brand, category, package]) AS text
    FROM transactions {sql.ATTRIBUTE_JOINS} WHERE {sql.IS_SALE}),
shares AS (
    SELECT batch_no, attribute, text, count(*) AS n, n / sum(n) OVER (PARTITION BY batch_no, attribute) AS part
    FROM cells GROUP BY 1, 2, 3),
differences AS (
    SELECT b.batch_no, attribute, text, sum(n) FILTER (s.batch_no IS NOT NULL) AS n,
           bool_or(s.batch_no IS NULL) AS in_history, sum(if(s.batch_no IS NULL, -part, part)) AS difference
    FROM (SELECT DISTINCT batch_no FROM shares WHERE batch_no IS NOT NULL) b
    JOIN shares s ON coalesce(s.batch_no, b.batch_no) = b.batch_no GROUP BY 1, 2, 3)
SELECT batch_no, attribute, sum(n)::BIGINT AS n_rows,
       CASE WHEN bool_or(in_history) THEN sum(abs(difference)) / 2 END AS distance,
       count(text) FILTER (NOT in_history) AS n_new_values
FROM differences GROUP BY 1, 2
"""
