"""Reference SQL for the expected output of the refresh replay job."""

from basketcast.plans import shared_sql as sql

_TRAINING_DATA_BY_VERSION = """
SELECT version, t.* FROM (SELECT DISTINCT coalesce(model_batch, -1) AS version FROM cycle)
JOIN transactions t ON coalesce(t.batch_no, -1) <= version
"""

REPLAYED_DECISIONS = f"""
WITH RECURSIVE {sql.BATCHES},
quantities AS (SELECT coalesce(batch_no, -1) AS arrival, items FROM transactions WHERE isfinite(items) AND items > 0),
means AS (
    SELECT row_number() OVER (ORDER BY batch_no) AS turn, batch_no,
           (SELECT avg(items) FROM quantities WHERE arrival = batch_no) AS new_mean,
           (SELECT avg(items) FROM quantities WHERE arrival <= batch_no) AS pooled_mean
    FROM batch_list),
cycle(turn, batch_no, old_mean, new_mean, retrain, baseline, model_batch) AS (
    SELECT 0::BIGINT, NULL::INT, NULL::DOUBLE, NULL::DOUBLE, false, {sql.BASELINE_MEAN}, NULL::INT
    UNION ALL
    SELECT m.turn, m.batch_no, c.baseline, m.new_mean,
           c.baseline IS NULL OR coalesce(abs(m.new_mean - c.baseline) > 0.1, false) AS drifted,
           if(drifted, m.pooled_mean, c.baseline), if(drifted, m.batch_no, c.model_batch)
    FROM cycle c JOIN means m ON m.turn = c.turn + 1),
{sql.build_dense_panel_ctes(_TRAINING_DATA_BY_VERSION)}, {sql.PAIR_RATES}
SELECT batch_no, old_mean, new_mean, if(retrain, 'retrain', 'keep') AS action, model_batch,
       (SELECT count(DISTINCT (customer_id, product_id)) FROM batches JOIN likely USING (customer_id, product_id)
        WHERE batches.batch_no = cycle.batch_no AND version = coalesce(model_batch, -1)) AS n_pairs
FROM cycle WHERE turn > 0
"""
