"""Reference SQL for the expected output of the evaluation jobs."""

from basketcast.plans import shared_sql as sql
from basketcast.plans.scoring_sql import PRIORITY_LIST

_HELD_OUT_PREDICTIONS = """
SELECT split, customer_id, product_id, target AS truth, prediction AS guess
FROM dense JOIN rates USING (customer_id, product_id) WHERE split <> 'train'
"""

HELD_OUT_REPORT = f"WITH {sql.HISTORY_MODEL}, {sql.class_report(_HELD_OUT_PREDICTIONS, 'split')} SELECT * FROM report"

SEGMENT_ERRORS = f"""
WITH {sql.HISTORY_MODEL}, {sql.DIMENSIONS},
cells AS (
    SELECT truth, guess, unnest(['customer_type', 'region_id', 'brand', 'package']) AS attribute,
           unnest([customer_type, region_id::VARCHAR, brand, package]) AS text
    FROM ({_HELD_OUT_PREDICTIONS}) {sql.ATTRIBUTE_JOINS} WHERE split = 'valid')
SELECT attribute, coalesce(text, '') AS attribute_value, text IS NULL AS is_missing,
       count(*) FILTER (truth = 1 AND guess = 1) AS tp, count(*) FILTER (truth = 0 AND guess = 1) AS fp,
       count(*) FILTER (truth = 1 AND guess = 0) AS fn, count(*) FILTER (truth = 0 AND guess = 0) AS tn,
       {sql.safe_divide("tp", "tp + fp")} AS precision, {sql.safe_divide("tp", "tp + fn")} AS recall, avg(guess) AS predicted_rate
FROM cells GROUP BY 1, 2, 3
"""

_REALISED_CTES = f"""
{sql.BATCHES},
realised AS (SELECT DISTINCT batch_no, customer_id, product_id, purchase_date FROM batches WHERE {sql.IS_SALE}),
realised_pairs AS (SELECT DISTINCT batch_no, customer_id, product_id, 1 AS y_true FROM realised)
"""

REALISED_SALES = f"WITH {_REALISED_CTES} SELECT * FROM realised"

PAIR_OUTCOMES = f"""
WITH {_REALISED_CTES}, {sql.SUBMITTED_PAIRS}
SELECT batch_no, customer_id, product_id, coalesce(y_true, 0) AS y_true, coalesce(y_pred, 0) AS y_pred,
       CASE WHEN y_true = y_pred THEN 'hit' WHEN y_pred = 1 THEN 'false_alarm' ELSE 'miss' END AS outcome
FROM realised_pairs
FULL JOIN (SELECT *, 1 AS y_pred FROM submitted_pairs SEMI JOIN batch_list USING (batch_no))
    USING (batch_no, customer_id, product_id)
"""

_OUTCOMES = f"SELECT batch_no, y_true AS truth, y_pred AS guess FROM ({PAIR_OUTCOMES})"

BATCH_CLASS_REPORTS = (
    f"WITH {sql.class_report(_OUTCOMES, 'batch_no')} SELECT * FROM report"
)

_PREDICTION_SCORES = f"""
counts AS (
    SELECT batch_no,
           (SELECT min(purchase_date)::DATE FROM realised WHERE batch_no = b.batch_no) AS min_date,
           (SELECT max(purchase_date)::DATE FROM realised WHERE batch_no = b.batch_no) AS max_date,
           (SELECT count(*) FROM claims WHERE batch_no = b.batch_no) AS n_predicted,
           (SELECT count(*) FROM realised WHERE batch_no = b.batch_no) AS n_realised,
           (SELECT count(*) FROM realised_pairs WHERE batch_no = b.batch_no) AS n_realised_pairs,
           (SELECT count(*) FROM realised_pairs NATURAL JOIN claims WHERE batch_no = b.batch_no) AS n_hits
    FROM batch_list b)
SELECT *, {sql.safe_divide("n_hits", "n_predicted")} AS precision, {sql.safe_divide("n_hits", "n_realised")} AS recall,
       {sql.safe_divide("n_hits", "n_realised_pairs")} AS recall_pairs,
       {sql.safe_divide("2 * n_hits", "n_predicted + n_realised_pairs")} AS f1
FROM counts
"""

BATCH_SCORES = f"WITH {_REALISED_CTES}, {sql.SUBMITTED_PAIRS}, claims AS (FROM submitted_pairs), {_PREDICTION_SCORES}"

OWN_BATCH_SCORES = f"""
WITH {_REALISED_CTES}, {sql.HISTORY_MODEL},
claims AS (SELECT DISTINCT batch_no, customer_id, product_id FROM batches JOIN likely USING (customer_id, product_id)),
{_PREDICTION_SCORES}
"""

_TRANSACTIONS_BY_VERSION = """
SELECT -1 AS version, * FROM transactions WHERE batch_no IS NULL
UNION ALL SELECT b.batch_no, t.* FROM batch_list b JOIN transactions t ON coalesce(t.batch_no, -1) < b.batch_no
"""

WALK_FORWARD_SCORES = f"""
WITH {_REALISED_CTES}, {sql.build_dense_panel_ctes(_TRANSACTIONS_BY_VERSION)}, {sql.PAIR_RATES},
cases AS (
    SELECT batch_no, 'frozen' AS policy, -1 AS version FROM batch_list
    UNION ALL SELECT batch_no, 'retrained', batch_no FROM batch_list),
counts AS (
    SELECT batch_no, policy, (SELECT count(*) FROM likely WHERE version = c.version) AS n_predicted,
           (SELECT count(*) FROM realised_pairs WHERE batch_no = c.batch_no) AS n_realised_pairs,
           (SELECT count(*) FROM likely JOIN realised_pairs USING (customer_id, product_id)
            WHERE version = c.version AND batch_no = c.batch_no) AS n_hits
    FROM cases c)
SELECT *, {sql.safe_divide("n_hits", "n_predicted")} AS precision, {sql.safe_divide("n_hits", "n_realised_pairs")} AS recall,
       {sql.safe_divide("2 * n_hits", "n_predicted + n_realised_pairs")} AS f1
FROM counts
"""

OFFER_HIT_RATES = f"""
WITH {_REALISED_CTES}, offers AS ({PRIORITY_LIST})
SELECT batch_no, rank::INT AS rank, count(product_id) AS n_offers, count(is_active) AS n_active,
       count(y_true) AS n_hits, {sql.safe_divide("n_hits", "n_offers")} AS hit_rate,
       {sql.safe_divide("n_hits", "n_active")} AS active_hit_rate
FROM (FROM batch_list, range(1, 6) ranks(rank)) LEFT JOIN offers USING (rank)
LEFT JOIN (SELECT DISTINCT batch_no, customer_id, true AS is_active FROM realised) USING (batch_no, customer_id)
LEFT JOIN realised_pairs USING (batch_no, customer_id, product_id)
GROUP BY 1, 2
"""
