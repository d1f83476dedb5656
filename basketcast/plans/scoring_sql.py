"""Reference SQL queries for the scoring jobs."""

from basketcast.plans import shared_sql as sql

PRIORITY_LIST = f"""
WITH {sql.HISTORY_MODEL}, {sql.PRODUCT_NAMES}
SELECT customer_id, (SELECT max(week_start) + 7 FROM dense) AS week_start,
       row_number() OVER (PARTITION BY customer_id ORDER BY probability DESC, product_id)::INT AS rank,
       product_id, product_name, probability
FROM likely JOIN product_names USING (product_id) SEMI JOIN customers USING (customer_id)
QUALIFY rank <= 5
"""

PAIR_RATES = f"WITH {sql.HISTORY_MODEL} SELECT * EXCLUDE (version) FROM rates"

LATEST_BATCH_PREDICTIONS = f"""
WITH {sql.HISTORY_MODEL}, {sql.BATCHES}
SELECT DISTINCT batch_no, customer_id, product_id FROM latest_batch JOIN likely USING (customer_id, product_id)
"""

PREDICTION_FILE_COUNTS = f"""
WITH {sql.HISTORY_MODEL}, {sql.BATCHES},
pairs AS (SELECT DISTINCT batch_no, customer_id, product_id FROM batches)
SELECT batch_no, 'pares_pred_batch_t' || batch_no || '.csv' AS output_name,
       count(*) FILTER (pairs.customer_id IS NOT NULL AND pairs.product_id IS NOT NULL) AS n_scored,
       count(probability) AS n_pairs, count(DISTINCT likely.customer_id) AS n_customers,
       count(DISTINCT likely.product_id) AS n_products
FROM pairs LEFT JOIN likely USING (customer_id, product_id) GROUP BY batch_no
"""

NEXT_WEEK_FORECAST = f"""
WITH {sql.BATCHES}, {sql.build_dense_panel_ctes("SELECT 0 AS version, * FROM transactions")}, {sql.PAIR_RATES}
SELECT customer_id, product_id, (SELECT max(week_start) + 7 FROM dense) AS week_start, probability FROM likely
"""

_VALIDATION_PREDICTIONS = """
SELECT split, target AS truth, prediction AS guess
FROM dense JOIN rates USING (customer_id, product_id) WHERE split = 'valid'
"""

RUN_RECORD = f"""
WITH {sql.HISTORY_MODEL}, {sql.SALES}, {sql.class_report(_VALIDATION_PREDICTIONS, "split")},
entries(kind, name, metric_value, param_value) AS (
    SELECT 'metric', 'f1_score_val', coalesce((SELECT f1 FROM report WHERE label = 'weighted avg'), 0), NULL
    UNION ALL
    SELECT 'param', name, NULL, setting
    FROM (VALUES ('criterion', 'gini'), ('class_weight', 'balanced'), ('max_depth', 'None'),
                 ('min_samples_split', '2'), ('min_samples_leaf', '1')) settings(name, setting))
SELECT * FROM (SELECT strftime(max(purchase_date), 'tree_run_%Y%m%d') AS run_name FROM sales), entries
WHERE run_name IS NOT NULL
"""
