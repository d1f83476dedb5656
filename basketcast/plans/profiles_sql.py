"""Reference SQL for the expected output of the profiling jobs."""

from basketcast.plans import shared_sql as sql

ID_COVERAGE = f"WITH {sql.ACTIVE_PANEL} " + " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, count(listed) AS n_listed, count(bought) AS n_panel,
           count(*) FILTER (bought = 1) AS n_positive,
           count(listed) FILTER (bought IS DISTINCT FROM 1) AS n_idle, count(*) - count(listed) AS n_unlisted
    FROM (SELECT {entity}_id, true AS listed FROM {entity}s)
    FULL JOIN (SELECT {entity}_id, max(target) AS bought FROM active GROUP BY 1) USING ({entity}_id)
    """ for entity in ("customer", "product"))

WEEKLY_POSITIVES = f"""
WITH {sql.ACTIVE_PANEL} SELECT week_start, count(*) AS n_positive FROM active WHERE target = 1 GROUP BY 1
"""

PANEL_MISSING_VALUES = f"""
WITH {sql.ACTIVE_PANEL}, {sql.DIMENSIONS},
described AS (
    SELECT customer_id, product_id, week_start, isoyear(week_start) AS year, week(week_start) AS week, target,
           {sql.ATTRIBUTES}
    FROM active {sql.ATTRIBUTE_JOINS}),
present AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM described)
SELECT column_name, n_rows, n_rows - n_present AS n_missing
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present)
"""

PANEL_SIZES = f"WITH {sql.ACTIVE_PANEL}, {sql.build_dense_panel_ctes()} " + " UNION ALL ".join(
    f"""
    SELECT '{panel}' AS panel, count(DISTINCT week_start) AS n_weeks, count(DISTINCT customer_id) AS n_customers,
           count(DISTINCT product_id) AS n_products, count(*) AS n_rows,
           count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
           min(week_start) AS first_week, max(week_start) AS last_week,
           (max(week_start) - min(week_start))::INT AS span_days
    FROM {panel}
    """ for panel in ("active", "dense")
)

SPLIT_HISTOGRAM = f"""
WITH {sql.ACTIVE_PANEL},
periods AS (
    SELECT split, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS split_rows
    FROM active GROUP BY 1)
SELECT split,
       CASE WHEN first_week = last_week THEN 1
            ELSE least(50, 50 * (week_start - first_week) // (last_week - first_week) + 1) END::INT AS bin,
       first_week, last_week, split_rows, count(*) AS n_rows
FROM active JOIN periods USING (split) GROUP BY ALL
"""

WEEKLY_DISTINCT_PRODUCTS = f"""
WITH {sql.SALES}
SELECT customer_id, isoyear(week_start)::INT AS year, week(week_start)::INT AS week,
       count(DISTINCT product_id) AS n_products
FROM sales SEMI JOIN products USING (product_id) GROUP BY 1, 2, 3
"""

SELLING_WEEKS = f"""
WITH {sql.SALES}
SELECT product_id, count(DISTINCT isoyear(week_start)) AS n_years, count(DISTINCT week(week_start)) AS n_week_numbers,
       count(DISTINCT week_start) AS n_weeks, n_years + n_week_numbers / 100 AS activity_key
FROM sales SEMI JOIN products USING (product_id) GROUP BY 1
"""

_MEASURES_CTE = f"""
measures AS (
    SELECT 'basket_breadth' AS measure, 100 * n_products AS hundredths FROM ({WEEKLY_DISTINCT_PRODUCTS})
    UNION ALL SELECT 'product_activity', 100 * n_years + n_week_numbers FROM ({SELLING_WEEKS}))
"""

MEASURE_HISTOGRAMS = f"""
WITH {_MEASURES_CTE},
ranges AS (
    SELECT measure, CASE WHEN min(hundredths) = max(hundredths) THEN 50 ELSE 0 END AS margin,
           min(hundredths) - margin AS low, max(hundredths) - min(hundredths) + 2 * margin AS span
    FROM measures GROUP BY 1)
SELECT measure, bin::INT AS bin, (low + span * (bin - 1) / 20) / 100 AS lo, (low + span * bin / 20) / 100 AS hi,
       count(*) FILTER (least(20, 20 * (hundredths - low) // span + 1) = bin) AS n
FROM measures JOIN ranges USING (measure), range(1, 21) bins(bin) GROUP BY 1, 2, 3, 4
"""

MEASURE_DENSITIES = f"""
WITH {_MEASURES_CTE},
samples AS (SELECT measure, hundredths / 100 AS v FROM measures),
shapes AS (
    SELECT measure, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM samples GROUP BY 1 HAVING low < high),
points AS (
    SELECT measure, h, point_no, low + (high - low) * (point_no - 1) / 199 AS x FROM shapes, range(1, 201) p(point_no)),
curves AS (
    SELECT measure, point_no::INT AS point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN samples USING (measure) GROUP BY 1, 2, 3)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves
"""

CUSTOMER_TOTALS = f"""
WITH {sql.SALES}
SELECT customer_id, count(items) AS n_lines, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT week_start) AS n_weeks,
       count(DISTINCT (week_start, product_id)) / nullif(n_weeks, 0) AS mean_weekly_products,
       min(purchase_date)::DATE AS first_date, max(purchase_date)::DATE AS last_date
FROM sales FULL JOIN customers USING (customer_id) GROUP BY 1
"""

REPURCHASE_INTERVALS = f"""
WITH {sql.SALES},
gaps AS (
    SELECT *, sold_on - lag(sold_on) OVER (PARTITION BY customer_id, product_id ORDER BY sold_on) AS gap
    FROM (SELECT DISTINCT customer_id, product_id, purchase_date::DATE AS sold_on FROM sales))
SELECT product_id, count(DISTINCT customer_id) AS n_buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS n_repeat_buyers,
       count(gap) AS n_gaps, avg(gap) AS mean_gap_days
FROM gaps GROUP BY 1
"""
