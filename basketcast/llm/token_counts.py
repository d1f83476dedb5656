"""Per-document token counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length

from basketcast.llm.tokenizing import BATCH_BYTES, Vocabulary
from basketcast.llm.words import make_text_udf


def token_count(
    spark: SparkSession, text_col: Column | str, tokenizer_path: str
) -> Column:
    """Count the tokens in a text column using an Arrow UDF that returns only the counts to Spark.

    ``tokenizer_path`` points to a ``.json`` or ``.model`` file, which is read on the driver and broadcast.
    """
    vocab = spark.sparkContext.broadcast(Vocabulary.read(tokenizer_path))
    count_udf = make_text_udf(
        spark,
        lambda texts: pa.array(vocab.value.encoder.lengths(texts)),
        "bigint",
        BATCH_BYTES,
    )
    return count_udf(make_valid_utf8(text_col))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (exceeds ``max_tokens``).

    Counts cover the full text and exclude BOS, EOS and padding tokens. Null text is treated as empty, and invalid
    UTF-8 is tokenized as the replacement character. Rows are counted independently, even with null or duplicate ids.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    n_tokens = token_count(docs.sparkSession, "text", tokenizer_path)
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)
