"""Skew-resistant joins: lookups with hot keys, and cross joins of rows with a key set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from basketcast.runtime import (
    repartition_for_fan_out,
    collection_literal,
    materialise,
    create_small_df,
)

HOT_KEY_SHARE = 0.002
INLINE_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left, inner or semi join a possibly skewed DataFrame to a lookup table with few rows per key.

    Broadcast the lookup table if it is within the session's broadcast threshold; otherwise use ``salted_join``.
    """
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left, inner, semi or anti join two large tables, where ``df`` may be arbitrarily skewed on the join keys.

    One pass finds the hot keys, whose rows are salted across tasks; only their lookup rows are replicated per salt.
    """
    hashed_key = key_hash(lookup, keys)
    hot_hashes = (
        df.select(hashed_key.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    is_hot = hashed_key.isin(hot_hashes)
    n_salts = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt", _explode_range(when(is_hot, n_salts).otherwise(1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in ``df``: equal ``int`` and ``bigint`` values join but hash differently."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


class KeySet:
    """Distinct ``bigint`` keys that form one side of a cross join, such as the catalogue's product ids."""

    def __init__(self, keys: DataFrame):
        self._source = keys
        (self.name,) = keys.columns

    @cached_property
    def _inline(self) -> list[int] | None:
        """The sorted keys collected to the driver, or None if there are more than ``INLINE_KEYS``."""
        head = self._source.take(INLINE_KEYS + 1)
        return sorted(row[0] for row in head) if len(head) <= INLINE_KEYS else None

    @cached_property
    def keys(self) -> DataFrame:
        """The keys as a DataFrame that is cheap to reuse."""
        if self._inline is None:
            return materialise(self._source)
        records = [{self.name: key} for key in self._inline]
        return create_small_df(
            self._source.sparkSession, records, f"{self.name} bigint"
        )

    @cached_property
    def size(self) -> int:
        return self.keys.count() if self._inline is None else len(self._inline)

    def spread(
        self,
        df: DataFrame,
        attributes: DataFrame | None = None,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Cross join ``df`` with the keys, adding each key's ``attributes`` if given.

        A small key set is exploded from an array literal, with no join or shuffle. For a large one, keys are hashed
        into chunks and rows into stripes, and each of about ``n_tasks`` tasks joins one chunk with one stripe.
        """
        if self._inline is None:
            return self._join_blocks(self._stripes(df, n_tasks), attributes, n_tasks)
        grid = df.withColumn(
            self.name, explode(collection_literal(self._inline, "array<bigint>"))
        )
        # Spark's size estimate ignores the explode, so an inner join could broadcast the grid.
        return grid if attributes is None else grid.join(attributes, self.name, "left")

    def fill_grid(
        self,
        df: DataFrame,
        cells: DataFrame,
        n_tasks: int,
        attributes: DataFrame | None = None,
        ranged: bool = False,
    ) -> DataFrame:
        """Cross join like ``spread`` in ``n_tasks`` tasks, filling in values from ``cells`` and defaulting to 0.

        The columns of ``cells`` are, in order, the row identifiers, the key and the value. Cells are joined before
        the fan-out, as a map no larger than a small key set or one chunk, so the grid is never shuffled.
        If ``ranged`` and the key set is small, the rows are range-partitioned and sorted within partitions.
        """
        *row_keys, _, value_col = cells.columns
        value_map = map_from_entries(collect_list(struct(self.name, value_col))).alias(
            value_col
        )
        if self._inline is None:
            chunk_maps = (
                cells.join(self.keys, self.name, "left_semi")
                .groupBy(*row_keys, self._chunk)
                .agg(value_map)
            )
            labelled = self._stripes(df, n_tasks).join(
                chunk_maps, [*row_keys, "_chunk"], "left"
            )
            grid = self._join_blocks(labelled, attributes, n_tasks)
        else:
            matched_cells = cells.where(
                f"{self.name} IN ({', '.join(map(str, self._inline)) or 'NULL'})"
            )
            labelled = df.join(
                matched_cells.groupBy(*row_keys).agg(value_map), row_keys, "left"
            )
            if ranged:
                partitioned = labelled.repartitionByRange(
                    n_tasks, *row_keys
                ).sortWithinPartitions(*row_keys)
            else:
                partitioned = repartition_for_fan_out(labelled, row_keys, n_tasks)
            grid = self.spread(partitioned, attributes)
        return grid.withColumn(
            value_col, coalesce(col(value_col)[col(self.name)], lit(0))
        )

    @property
    def _n_chunks(self) -> int:
        return math.ceil(self.size / INLINE_KEYS)

    @property
    def _chunk(self) -> Column:
        return (
            pmod(xxhash64(self.name), lit(self._n_chunks)).cast("int").alias("_chunk")
        )

    def _n_stripes(self, n_tasks: int | None) -> int:
        return max(
            self._source.sparkSession.sparkContext.defaultParallelism,
            (n_tasks or 0) // self._n_chunks,
        )

    def _stripes(self, df: DataFrame, n_tasks: int | None) -> DataFrame:
        """Assign each row to a hash bucket (``_stripe``) and replicate it once per key chunk."""
        stripe = pmod(xxhash64(*df.columns), lit(self._n_stripes(n_tasks))).cast("int")
        return df.withColumn("_stripe", stripe).withColumn(
            "_chunk", _explode_range(lit(self._n_chunks))
        )

    def _join_blocks(
        self, stripes: DataFrame, attributes: DataFrame | None, n_tasks: int | None
    ) -> DataFrame:
        join_keys = ["_stripe", "_chunk"]
        n_stripes = self._n_stripes(n_tasks)
        keys = (
            self.keys
            if attributes is None
            else self.keys.join(attributes, self.name, "left")
        )
        chunks = keys.select("*", self._chunk).withColumn(
            "_stripe", _explode_range(lit(n_stripes))
        )
        # Spark plans by input size, not output size, so prevent it from broadcasting or coalescing either side.
        stripes, chunks = (
            side.repartition(n_stripes * self._n_chunks, *join_keys)
            for side in (stripes, chunks)
        )
        return stripes.join(chunks.hint("merge"), join_keys).drop(*join_keys)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
