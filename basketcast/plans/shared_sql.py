"""SQL fragments shared by the ``*_sql`` modules.

Those modules contain DuckDB reference queries that give the tests an independent expected result for each job.
The queries favour readability, expand every panel row by row, and are never run by the jobs themselves.
The fragments here are common table expressions (CTEs) and the expressions used to build them.
"""

NUMERIC_ATTRIBUTES = "region_id, y, x, num_deliver_per_week, num_visit_per_week, size"
TEXT_ATTRIBUTES = "customer_type, brand, category, sub_category, segment, package"
ATTRIBUTES = """
    region_id, customer_type, y, x, num_deliver_per_week, num_visit_per_week,
    brand, category, sub_category, segment, package, size
"""

IS_COMPLETE = "customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL AND isfinite(items)"
IS_SALE = f"{IS_COMPLETE} AND items > 0"
WEEK_START = "date_trunc('week', purchase_date)::DATE"


def nan_to_null(column: str) -> str:
    """Replace NaN with NULL. Compares as text: DuckDB may skip a numeric check as Parquet statistics omit NaN."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


DIMENSIONS = f"""
listed_customers AS (SELECT * REPLACE ({nan_to_null("y")} AS y, {nan_to_null("x")} AS x) FROM customers),
listed_products AS (SELECT * REPLACE ({nan_to_null("size")} AS size) FROM products)
"""
ATTRIBUTE_JOINS = "LEFT JOIN listed_customers USING (customer_id) LEFT JOIN listed_products USING (product_id)"

PRODUCT_NAMES = f"""
product_names AS (
    SELECT product_id,
           coalesce(brand, 'None') || ' | ' || coalesce(sub_category, 'None') || ' ' || coalesce(segment, 'None')
           || ' | ' || coalesce(package, 'None') || ' '
           || coalesce(printf('%.2f', {nan_to_null("size")}), 'nan') || 'L' AS product_name
    FROM products)
"""

BATCHES = r"""
deliveries AS (
    SELECT file_name, try_cast(regexp_extract(file_name, '^batch_t([0-9]{1,9})\.parquet$', 1) AS INT) AS batch_no,
           customer_id, product_id, order_id,
           epoch_ms(CASE WHEN purchase_date BETWEEN -62135596800000 AND 253402300799999 THEN purchase_date END)
               AS purchase_date,
           items
    FROM purchase_batches),
batches AS (SELECT * EXCLUDE (file_name) FROM deliveries WHERE batch_no IS NOT NULL),
batch_list AS (SELECT DISTINCT batch_no FROM batches),
latest_batch AS (SELECT * FROM batches WHERE batch_no = (SELECT max(batch_no) FROM batches)),
transactions AS (SELECT NULL::INT AS batch_no, * FROM purchases UNION ALL BY NAME SELECT * FROM batches)
"""

SUBMITTED_PAIRS = r"""
submitted_fields AS (
    SELECT try_cast(regexp_extract(file_name, '^pares_pred_batch_t([0-9]{1,9})\.csv$', 1) AS INT) AS batch_no,
           [trim(field, ' ' || chr(13)) FOR field IN string_split(line_text, ',')] AS fields
    FROM submitted_lines),
submitted_pairs AS (
    SELECT DISTINCT batch_no, try_cast(fields[1] AS BIGINT) AS customer_id, try_cast(fields[2] AS BIGINT) AS product_id
    FROM submitted_fields
    WHERE batch_no IS NOT NULL AND len(fields) = 2
      AND regexp_full_match(fields[1], '[0-9]{1,18}') AND regexp_full_match(fields[2], '[0-9]{1,18}'))
"""

BASELINE_MEAN = (
    "(SELECT max(mean) FROM drift_baseline WHERE feature = 'items' AND isfinite(mean))"
)

SALES = (
    f"sales AS (SELECT *, {WEEK_START} AS week_start FROM purchases WHERE {IS_SALE})"
)


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def time_split(window: str = "") -> str:
    """Assign each panel row to the train, validation or test split by its position in the window's date range."""
    first_week, last_week = (
        f"{agg_func}(week_start) OVER ({window})" for agg_func in ("min", "max")
    )
    return f"""
        CASE WHEN week_start - {first_week} <= ({last_week} - {first_week}) * 6 // 10 THEN 'train'
             WHEN week_start - {first_week} <= ({last_week} - {first_week}) * 8 // 10 THEN 'valid' ELSE 'test' END"""


ACTIVE_PANEL = f"""
ordered AS (SELECT *, {WEEK_START} AS week_start FROM purchases WHERE {IS_COMPLETE} AND items >= 0),
active AS (
    SELECT customer_id, product_id, week_start, coalesce(target, 0) AS target, {time_split()} AS split
    FROM (SELECT DISTINCT customer_id, week_start FROM ordered) JOIN (SELECT product_id FROM products) ON true
    LEFT JOIN (SELECT DISTINCT customer_id, product_id, week_start, 1 AS target FROM ordered WHERE items > 0)
        USING (customer_id, product_id, week_start))
"""


def build_dense_panel_ctes(lines: str = "SELECT 0 AS version, * FROM purchases") -> str:
    """Build the CTEs for ``dense``, which holds one production panel per ``version`` of the order lines."""
    return f"""
dense_sales AS (
    SELECT DISTINCT version, customer_id, product_id, {WEEK_START} AS week_start, 1 AS target
    FROM ({lines}) WHERE {IS_SALE}),
dense AS (
    SELECT version, customer_id, product_id, week_start, coalesce(target, 0) AS target,
           {time_split("PARTITION BY version")} AS split
    FROM (SELECT DISTINCT version, customer_id FROM dense_sales)
    JOIN (SELECT DISTINCT version, product_id FROM dense_sales) USING (version)
    JOIN (SELECT DISTINCT version, week_start FROM dense_sales) USING (version)
    LEFT JOIN dense_sales USING (version, customer_id, product_id, week_start))
"""


PAIR_RATES = """
pair_counts AS (
    SELECT version, customer_id, product_id, sum(target) AS p, sum(1 - target) AS n,
           sum(sum(target)) OVER (PARTITION BY version) AS all_p,
           sum(sum(1 - target)) OVER (PARTITION BY version) AS all_n
    FROM dense WHERE split = 'train' GROUP BY version, customer_id, product_id),
rates AS (
    SELECT version, customer_id, product_id, p::BIGINT AS n_positive, n::BIGINT AS n_negative,
           CASE WHEN all_n = 0 THEN 1 ELSE p * all_n / (p * all_n + n * all_p) END::DOUBLE AS probability,
           (all_n = 0 OR p * all_n > n * all_p)::INT AS prediction
    FROM pair_counts),
likely AS (SELECT version, customer_id, product_id, probability FROM rates WHERE prediction = 1)
"""

HISTORY_MODEL = f"{build_dense_panel_ctes()}, {PAIR_RATES}"


def class_report(predictions_sql: str, group_col: str) -> str:
    """Build the CTEs for ``report``, a classification report per group. The input needs ``truth`` and ``guess``."""
    return f"""
class_counts AS (
    SELECT {group_col}, label, count_if(truth = label AND guess = label) AS hits,
           count_if(guess = label) AS guesses, count_if(truth = label) AS support
    FROM ({predictions_sql}), (VALUES (0), (1)) classes(label) GROUP BY ALL),
class_scores AS (
    SELECT *, {safe_divide("hits", "guesses")} AS p, {safe_divide("hits", "support")} AS r,
           {safe_divide("2 * hits", "guesses + support")} AS f
    FROM class_counts),
report({group_col}, label, precision, recall, f1, support) AS (
    SELECT {group_col}, label::VARCHAR, p, r, f, support::BIGINT FROM class_scores
    UNION ALL
    SELECT {group_col}, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM class_scores GROUP BY 1
    UNION ALL
    SELECT {group_col}, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
           sum(support)::BIGINT
    FROM class_scores GROUP BY 1
    UNION ALL
    SELECT {group_col}, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support), sum(hits) / sum(support),
           sum(support)::BIGINT
    FROM class_scores GROUP BY 1)
"""
