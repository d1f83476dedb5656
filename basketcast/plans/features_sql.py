"""Reference SQL for the expected output of the feature jobs."""

from basketcast.plans import shared_sql as sql

_NUMERIC_COLUMNS = sql.NUMERIC_ATTRIBUTES.split(", ")
_TEXT_COLUMNS = sql.TEXT_ATTRIBUTES.split(", ")
_NUMERIC_FEATURES = [
    "customer_id",
    "product_id",
    "year",
    "week",
    "month",
    "dayofweek",
    *_NUMERIC_COLUMNS,
]

_BASE_CTES = f"""
{sql.ACTIVE_PANEL}, {sql.DIMENSIONS},
described AS (
    SELECT customer_id, product_id, week_start, split, target, {sql.TEXT_ATTRIBUTES},
           isoyear(week_start) AS year, week(week_start) AS week, month(week_start) AS month, 0 AS dayofweek,
           {", ".join(f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS {name}" for name in _NUMERIC_COLUMNS)}
    FROM active {sql.ATTRIBUTE_JOINS}),
train AS (FROM described WHERE split = 'train'),
pairs AS (SELECT DISTINCT customer_id, product_id, {sql.NUMERIC_ATTRIBUTES}, {sql.TEXT_ATTRIBUTES} FROM described)
"""

# (centre, scale) expressions for each scaler, computed over the imputed training values v.
_STANDARD_SCALER = (
    "if(min(v) = max(v), min(v), favg(v))",
    "if(min(v) = max(v), 0, stddev_pop(v))",
)
_MINMAX_SCALER = ("min(v)", "max(v) - min(v)")
_ROBUST_SCALER = ("median(v)", "quantile_cont(v, 0.75) - quantile_cont(v, 0.25)")


def _impute_numeric(name: str, statistic: str = "median") -> str:
    return (
        f"coalesce({name}::DOUBLE, (SELECT {statistic}({name}::DOUBLE) FROM train), 0)"
    )


def _scale_column(name: str, scaler: tuple[str, str]) -> str:
    centre, scale = (
        f"(SELECT {statistic} FROM (SELECT {_impute_numeric(name)} AS v FROM train))"
        for statistic in scaler
    )
    return f"({_impute_numeric(name)} - {centre}) / coalesce(nullif({scale}, 0), 1)"


def _build_scaling_query(scaler: tuple[str, str]) -> str:
    columns = ", ".join(
        f"{_scale_column(name, scaler)} AS {name}" for name in _NUMERIC_COLUMNS
    )
    return f"WITH {_BASE_CTES} SELECT customer_id, product_id, {columns} FROM pairs"


def _impute_text(name: str) -> str:
    mode_query = f"SELECT {name} FROM train WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({name}, ({mode_query}), 'missing_value')"


def _slots(min_percent: int) -> str:
    counts_query = " UNION ALL ".join(
        f"SELECT {feature_index} AS block, '{name}' AS feature, text, count(*) AS n "
        f"FROM (SELECT {_impute_text(name)} AS text FROM train) GROUP BY text"
        for feature_index, name in enumerate(_TEXT_COLUMNS)
    )
    return f"""
    seen AS (SELECT *, 100 * n < {min_percent} * (SELECT count(*) FROM train) AS rare FROM ({counts_query})),
    slots AS (
        SELECT *, (dense_rank() OVER (PARTITION BY feature ORDER BY rare, if(rare, '', text)) - 1)::INT AS slot
        FROM seen),
    widths AS (SELECT feature, max(slot) + 1 AS width FROM slots GROUP BY 1)
    """


def _build_one_hot_query(min_percent: int) -> str:
    unpivot_query = " UNION ALL ".join(
        f"SELECT customer_id, product_id, '{name}' AS feature, {_impute_text(name)} AS text FROM pairs"
        for name in _TEXT_COLUMNS
    )
    return f"""
    WITH {_BASE_CTES}, {_slots(min_percent)}
    SELECT customer_id, product_id, feature, slot, width
    FROM ({unpivot_query}) LEFT JOIN slots USING (feature, text) JOIN widths USING (feature)
    """


IMPUTED_NUMERIC_ATTRIBUTES = f"WITH {_BASE_CTES} " + " UNION ALL ".join(f"""
    SELECT '{strategy}' AS strategy, customer_id, product_id,
           {", ".join(f"{_impute_numeric(name, statistic)} AS {name}" for name in _NUMERIC_COLUMNS)}
    FROM pairs
    """ for strategy, statistic in (("median", "median"), ("mean", "favg")))

IMPUTED_TEXT_ATTRIBUTES = f"""
WITH {_BASE_CTES}
SELECT 'most_frequent' AS strategy, customer_id, product_id,
       {", ".join(f"{_impute_text(name)} AS {name}" for name in _TEXT_COLUMNS)}
FROM pairs
UNION ALL
SELECT 'constant', customer_id, product_id, {", ".join(f"coalesce({name}, 'missing_value')" for name in _TEXT_COLUMNS)}
FROM pairs
"""

STANDARD_SCALED = _build_scaling_query(_STANDARD_SCALER)
MINMAX_SCALED = _build_scaling_query(_MINMAX_SCALER)
ROBUST_SCALED = _build_scaling_query(_ROBUST_SCALER)

ONE_HOT_INDICES = _build_one_hot_query(min_percent=0)
POOLED_ONE_HOT_INDICES = _build_one_hot_query(min_percent=5)

_ONE_HOT_POSITIONS = ", ".join(
    f"(SELECT place FROM places WHERE feature = '{name}' AND text = filled_{name}) AS hot_{name}"
    for name in _TEXT_COLUMNS
)

FEATURE_MATRIX = f"""
WITH {_BASE_CTES}, {_slots(0)},
places AS (SELECT feature, text, (11 + row_number() OVER (ORDER BY block, slot))::INT AS place FROM slots)
SELECT customer_id, product_id, week_start, split, target,
       {", ".join(f"{_scale_column(name, _STANDARD_SCALER)} AS z_{name}" for name in _NUMERIC_FEATURES)},
       {_ONE_HOT_POSITIONS}, (SELECT max(place) + 1 FROM places) AS width
FROM (SELECT *, {", ".join(f"{_impute_text(name)} AS filled_{name}" for name in _TEXT_COLUMNS)} FROM described)
"""

CLASS_WEIGHTS = f"""
WITH {sql.ACTIVE_PANEL}, classes AS (SELECT target, count(*) AS n_rows FROM active WHERE split = 'train' GROUP BY 1)
SELECT target, n_rows, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS balanced_weight,
       if(target = 0, 1, (sum(n_rows) OVER () - n_rows) / n_rows) AS boost_weight
FROM classes
"""
