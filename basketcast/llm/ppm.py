"""Byte-level prediction by partial matching (PPM), pretrained on a corpus, with the context trie in a DataFrame.

A byte is predicted from the longest context in which it was seen (Cleary and Witten, 1984). Each longer known
context incurs an escape, whose count is the context's number of distinct successors (method C; Moffat,
"Implementing the PPM data compression scheme", 1990). After an escape, that context's successors are excluded
from shorter contexts. Escaping the empty context falls back to a uniform distribution over unseen bytes.

An n-gram is a byte and its context, packed into one integer with the most recent byte least significant. A trie node
is a context packed the same way behind a leading 1 bit. Its parent is the context without its oldest byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    map_from_entries,
    map_keys,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from basketcast.llm.ragged import RaggedArray
from basketcast.llm.words import sliding_uint64
from basketcast.operators.joins import salted_join
from basketcast.runtime import materialise

MAX_ORDER = 6
# This byte never occurs in UTF-8. It marks the end of each text and pads the context of its first bytes.
BOUNDARY = 0xFF
N_SYMBOLS = 256


def byte_ngrams(texts: RaggedArray, order: int) -> RaggedArray:
    """Return the packed n-gram for each byte of each text, including the end-of-text marker."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    symbols = texts.padded(1, BOUNDARY)
    stream = np.concatenate([np.zeros(7, np.uint8), symbols.values])
    ngrams = sliding_uint64(stream, ">u8")[: len(symbols.values)] & np.uint64(
        _byte_mask(order + 1)
    )
    for position in range(order):
        pad_indices = symbols.offsets[:-1][symbols.lengths > position] + position
        ngrams[pad_indices] |= np.uint64(
            _byte_mask(order + 1) ^ _byte_mask(position + 1)
        )
    return symbols.with_values(ngrams)


@dataclass(frozen=True)
class ContextTrie:
    """A PPM context trie, stored in ``nodes`` with one row per observed context.

    ``successors`` maps each byte that followed the context to its count, and ``mass`` is their sum plus the escape
    count. ``excluded`` is the sum of the parent's counts for the same bytes. A node has at most 256 successors and
    256 children, so group sizes stay small at every step of building the trie.
    """

    nodes: DataFrame
    order: int

    @classmethod
    def of(cls, ngram_counts: DataFrame, order: int) -> ContextTrie:
        """Build the trie from a DataFrame of ``key`` (the packed n-gram) and ``count``."""
        edges = ngram_counts.select(
            explode(_context_node_ids(order)).alias("node"),
            _symbol().alias("symbol"),
            "count",
        )
        edges = edges.groupBy("node", "symbol").agg(F.sum("count").alias("count"))
        successors = map_from_entries(collect_list(struct("symbol", "count"))).alias(
            "successors"
        )
        nodes = materialise(
            edges.groupBy("node").agg(successors, F.sum(col("count") + 1).alias("mass"))
        )

        node = col("node")
        parent_ids = (
            when(node > 2 * 256**length, _node_id(node, length))
            for length in reversed(range(order))
        )
        parents = nodes.where(node < 256**order).select(
            node.alias("parent"), col("successors").alias("inherited")
        )
        with_parents = nodes.withColumn("parent", coalesce(*parent_ids, lit(0)))
        with_parents = with_parents.join(parents.hint("merge"), "parent", "left")
        zero = lit(0).cast("bigint")
        excluded = aggregate(
            map_keys("successors"), zero, lambda acc, byte: acc + col("inherited")[byte]
        )
        return cls(
            materialise(
                with_parents.select(*nodes.columns, excluded.alias("excluded"))
            ),
            order,
        )

    def seen_grams(self) -> DataFrame:
        """Return ``key``, ``count`` and ``value`` (log10 probability) for the n-grams that need no escape."""
        leaves = self.nodes.where(col("node") >= 256**self.order)
        edges = leaves.select(
            "node", "mass", explode("successors").alias("symbol", "count")
        )
        key = (col("node") - 256**self.order) * 256 + col("symbol")
        return edges.select(
            key.alias("key"), "count", log10(col("count") / col("mass")).alias("value")
        )

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return ``key`` and ``value`` (log10 probability) for seen or unseen n-grams, which must be distinct."""
        lookups = ngrams.select(
            "key", explode(_context_node_ids(self.order)).alias("node")
        )
        joined = salted_join(materialise(lookups), self.nodes.hint("merge"), ["node"])
        joined = joined.withColumns(
            {
                "count": try_element_at("successors", _symbol()),
                "escape": size("successors"),
            }
        )
        step = when(
            col("mass").isNotNull(),
            struct("node", "count", "escape", "mass", "excluded"),
        )
        paths = joined.groupBy("key").agg(
            sort_array(collect_list(step), asc=False).alias("path")
        )
        initial_state = _coder_state(lit(1.0), lit(False), lit(0), lit(0))
        return paths.select(
            "key",
            log10(aggregate("path", initial_state, _encode_or_escape, _finish)).alias(
                "value"
            ),
        )


def _encode_or_escape(state: Column, context: Column) -> Column:
    """Encode the byte in the next shorter context, or escape if it was never seen there."""
    probability = coalesce(context["count"], context["escape"]) / (
        context["mass"] - state["excluded"]
    )
    next_state = _coder_state(
        state["probability"] * probability,
        context["count"].isNotNull(),
        context["excluded"],
        context["escape"],
    )
    return when(state["is_coded"], state).otherwise(next_state)


def _finish(state: Column) -> Column:
    return state["probability"] / when(state["is_coded"], 1).otherwise(
        N_SYMBOLS - state["n_excluded"]
    )


def _coder_state(
    probability: Column, is_coded: Column, excluded: Column, n_excluded: Column
) -> Column:
    schema = (
        "struct<probability double, is_coded boolean, excluded bigint, n_excluded int>"
    )
    return struct(probability, is_coded, excluded, n_excluded).cast(schema)


def _context_node_ids(order: int) -> Column:
    """Return the node ids of every context of the n-gram in ``key``, from length 0 to ``order``."""
    return array(
        *(_node_id(shiftright("key", 8), length) for length in range(order + 1))
    )


def _node_id(context: Column, length: int) -> Column:
    return context.bitwiseAND(_byte_mask(length)) + 256**length


def _symbol() -> Column:
    return col("key").bitwiseAND(0xFF)


def _byte_mask(n_bytes: int) -> int:
    return 256**n_bytes - 1
