"""Texts and tables that are made up for the tests."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "an ber ca do el fi gor hu in jo ka lu mé ne or pa qui ra ße ti um vo wa xi yo zu".split()
_FUNCTION_WORDS = "the of and to a in is it".split()
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two words",
    "ÄÖ äö 語語 🙂 é a b c\u3000d",
    "nul\x00 nul \x00",
    "x" * 70_000,
    "line\nline\n\n\nline\r\n line\nline",
    "la " * 50,
]
# Intermediate and output column names, used to test name collisions with input columns.
CONFLICTING_COLUMNS = (
    "row kept matches size key draw rate copies component_id n_shingles verdict host path rule original payload "
    "content origin spans row_no sums score n_tokens target taken col _salt label quality features"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    words = []
    for _ in range(n_words):
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(words).strip().capitalize()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            ["web"] * len(texts) if sources is None else sources, pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def run_sql(query: str, data_dir: Path, table_name: str) -> pa.Table:
    """Run a DuckDB query against a single table that Spark wrote to ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet/*.parquet'"
        )
        return connection.sql(query).to_arrow_table()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
