"""Reference SQL for the output of each streaming job once all input has been processed."""

from basketcast.plans import shared_sql as sql
from basketcast.plans.evaluation_sql import BATCH_SCORES
from basketcast.plans.monitoring_sql import DRIFT_CHECK_COLUMNS
from basketcast.plans.serving_sql import PAIR_RESPONSES

ACCEPTED_LINES = f"WITH {sql.BATCHES} SELECT *, {sql.WEEK_START} AS week_start FROM batches WHERE {sql.IS_COMPLETE}"

BATCH_PREDICTIONS = f"""
WITH {sql.HISTORY_MODEL}, {sql.BATCHES}
SELECT DISTINCT batch_no, customer_id, product_id FROM batches JOIN likely USING (customer_id, product_id)
"""

WEEKLY_TOTALS = f"""
WITH {sql.BATCHES}
SELECT customer_id, product_id, {sql.WEEK_START} AS week_start, sum(items) AS items, count(*) AS n_lines
FROM transactions WHERE {sql.IS_SALE} GROUP BY 1, 2, 3
"""

BATCH_DRIFT_CHECKS = f"WITH {sql.BATCHES} SELECT batch_no, {DRIFT_CHECK_COLUMNS} FROM batches GROUP BY batch_no"

SUCCESSFUL_RESPONSES = (
    f"SELECT * EXCLUDE (status) FROM ({PAIR_RESPONSES}) WHERE status = 200"
)

PAIR_SCORES = (
    f"SELECT * EXCLUDE (min_date, max_date, n_realised, recall) FROM ({BATCH_SCORES})"
)
