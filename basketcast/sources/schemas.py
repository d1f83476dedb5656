"""Input table schemas and the column groups shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.functions.dates import utc_timestamp
from basketcast.runtime import create_small_df

Schema = dict[str, str]

PURCHASES: Schema = {
    "customer_id": "bigint",
    "product_id": "bigint",
    "order_id": "bigint",
    "purchase_date": "timestamp_ntz",
    "items": "double",
}
DELIVERIES: Schema = {"file_name": "string"} | PURCHASES
CUSTOMERS: Schema = {
    "customer_id": "bigint",
    "region_id": "bigint",
    "customer_type": "string",
    "y": "double",
    "x": "double",
    "num_deliver_per_week": "int",
    "num_visit_per_week": "int",
}
PRODUCTS: Schema = {
    "product_id": "bigint",
    "brand": "string",
    "category": "string",
    "sub_category": "string",
    "segment": "string",
    "package": "string",
    "size": "double",
}
SUBMITTED_LINES: Schema = {"file_name": "string", "line_text": "string"}
SERVICE_REQUESTS: Schema = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "route": "string",
    "customer_id": "string",
    "product_id": "string",
    "top_k": "int",
}
DRIFT_BASELINE: Schema = {"feature": "string", "mean": "double"}
PAIRS: Schema = {"customer_id": "bigint", "product_id": "bigint"}
BATCH_PAIRS: Schema = {"batch_no": "int"} | PAIRS

PAIR_KEY = list(PAIRS)
BATCH_PAIR_KEY = list(BATCH_PAIRS)
PANEL_KEY = [*PAIR_KEY, "week_start"]
LABELLED_COLUMNS = [*PANEL_KEY, "target"]

CUSTOMER_ATTRIBUTES = list(CUSTOMERS)[1:]
PRODUCT_ATTRIBUTES = list(PRODUCTS)[1:]
ATTRIBUTES = CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES
TEXT_ATTRIBUTES = [
    name for name in ATTRIBUTES if (CUSTOMERS | PRODUCTS)[name] == "string"
]
NUMERIC_ATTRIBUTES = [name for name in ATTRIBUTES if name not in TEXT_ATTRIBUTES]


class InputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return create_small_df(spark, [], to_ddl(schema)).limit(0)


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Check that the required columns exist and cast them to their declared types. Extra columns pass through."""
    fields_by_name = {field.name.lower(): field for field in df.schema}
    missing_cols = [name for name in schema if name not in fields_by_name]
    if missing_cols:
        raise InputError(
            f"{table_name} lacks the required column(s) {', '.join(missing_cols)}"
        )
    cast_cols = {}
    for name, expected_type in schema.items():
        field = fields_by_name[name]
        if (field.name, field.dataType.simpleString()) != (name, expected_type):
            column = col(field.name)
            is_timestamp = expected_type == "timestamp_ntz"
            cast_cols[name] = (
                utc_timestamp(column, field.dataType)
                if is_timestamp
                else column.cast(expected_type)
            )
    return df.withColumns(cast_cols) if cast_cols else df
