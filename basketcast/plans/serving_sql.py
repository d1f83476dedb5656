"""Reference SQL queries for the serving jobs."""

from basketcast.plans import shared_sql as sql


def _parse_id(column: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({column}, ' '), '[0-9]{{1,18}}') THEN try_cast({column} AS BIGINT) END"


_REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT request_id, route, customer_id IS NOT NULL AND product_id IS NOT NULL AS complete,
           {_parse_id("customer_id")} AS customer_id, {_parse_id("product_id")} AS product_id, coalesce(top_k, 5) AS k,
           date_trunc('week', received_at + INTERVAL 7 DAYS)::DATE AS week_start, week_start + 6 AS week_end
    FROM service_requests)
"""

PAIR_RESPONSES = f"""
WITH {sql.HISTORY_MODEL}, {_REQUESTS_CTE}
SELECT request_id, 200 AS status, customer_id, product_id, coalesce(prediction, 0) AS prediction, week_start, week_end
FROM requests LEFT JOIN rates USING (customer_id, product_id) WHERE route = 'predict_single' AND complete
UNION ALL BY NAME
SELECT request_id, 422 AS status FROM requests WHERE route = 'predict_single' AND NOT complete
"""

PRODUCT_BUYERS = f"""
WITH {sql.HISTORY_MODEL}, {_REQUESTS_CTE}
SELECT product_id, week_start, week_end, customer_id
FROM (SELECT DISTINCT product_id, week_start, week_end FROM requests WHERE route = 'buyers_for_product')
JOIN likely USING (product_id) SEMI JOIN customers USING (customer_id)
"""

OTHER_BUYER_COUNTS = f"""
WITH {sql.HISTORY_MODEL}, {_REQUESTS_CTE},
buyers AS (SELECT customer_id AS buyer, product_id FROM likely SEMI JOIN customers USING (customer_id))
SELECT request_id, customer_id, product_id, coalesce(prediction, 0) AS prediction, count(buyer) AS n_buyers,
       count(buyer) FILTER (buyer IS DISTINCT FROM customer_id) AS n_other_buyers
FROM requests LEFT JOIN rates USING (customer_id, product_id) LEFT JOIN buyers USING (product_id)
WHERE route = 'predict_single' AND complete GROUP BY 1, 2, 3, 4
"""

RECOMMENDATIONS = f"""
WITH {sql.HISTORY_MODEL}, {sql.PRODUCT_NAMES}, {_REQUESTS_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY product_id)::INT AS rank,
       customer_id, product_id, product_name, week_start
FROM (SELECT * EXCLUDE (product_id) FROM requests) JOIN likely USING (customer_id) JOIN product_names USING (product_id)
WHERE route = 'recommend_products' QUALIFY rank <= k
"""

FORECAST_WEEKS = f"WITH {_REQUESTS_CTE} SELECT request_id, week_start, week_end FROM requests WHERE route = 'current_week'"

CONVERSION_RATES = f"""
WITH {sql.BATCHES},
bought AS (
    SELECT DISTINCT customer_id, product_id, {sql.WEEK_START} AS week_start, true AS sold
    FROM transactions WHERE {sql.IS_SALE})
SELECT week_start, prediction, count(*) AS n_requests, count(sold) AS n_bought, count(sold) / count(*) AS bought_rate
FROM ({PAIR_RESPONSES}) LEFT JOIN bought USING (customer_id, product_id, week_start)
WHERE status = 200 GROUP BY 1, 2
"""
