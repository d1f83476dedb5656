"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Each document gets a sampling rate, its expected number of copies. The rates stay as close to 1 as possible in
relative entropy while every source meets its target word count (Hainmueller, "Entropy balancing for causal effects",
2012). The solution is an exponential tilt, rate = min(max_copies, exp(tilt * size)), with one tilt per source: the
dual variable of its constraint. Long documents are therefore repeated first when upsampling and dropped first when
downsampling, which changes the fewest documents.

The sampling plan has one row per source. A document's copy count depends only on that row and the document itself,
so no step collects a whole source in one task, and there can be as many sources as documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    exp,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from basketcast.llm.tables import MaterialisedTable
from basketcast.llm.words import WORD_PATTERN
from basketcast.operators.ordering import with_exclusive_cumsum
from basketcast.runtime import DEFAULT_SEED, collection_literal, materialise

# Newton's method stops when every source is within the absolute or relative tolerance of its target.
TOLERANCE_WORDS = 0.5
RELATIVE_TOLERANCE = 1e-6
MAX_ITERATIONS = 100
# The fraction of a document that must fit within the target in each rounding pass. The first pass does nearly all
# the work; later passes fill the gap left when a long document did not fit, and the last one rounds to nearest.
ROUNDING_PASSES = (1.0, 1.0, 0.5)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a corpus mix.

    ``weights`` maps sources to weights, defaulting to 0 for unlisted sources; None is the key for documents without a
    source. A sequence is assigned cyclically to the sources in code point order, nulls last. A total of ``budget``
    times the corpus word count is allocated by weight. Each source is capped at ``max_copies`` times its own word
    count, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = DEFAULT_SEED


def plan_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words ``taken``, ``source``,
    ``rate`` and ``copies`` (the rate rounded down or up). Each source ends up within half a document of its target.

    Sampling uses a hash of id and text, so it is deterministic regardless of partitioning. Duplicate rows are all
    counted and rounded the same way, like one long document. Null text has size 0, documents with a null source form
    their own source, and empty input produces empty output.
    """
    doc_sizes = materialise(_with_sizes(docs, config))
    df = _with_copies(
        doc_sizes, _fit_sampling_plan(doc_sizes, config), config
    ).withColumn("taken", col("copies") * col("size"))
    return df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row by its ``plan_copies`` count and preserving all columns."""
    plan = _fit_sampling_plan(materialise(_with_sizes(docs, config)), config)
    df = _with_copies(_with_sizes(docs, config, struct("*").alias("row")), plan, config)
    return df.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _with_sizes(docs: DataFrame, config: MixConfig, *extra_cols: Column) -> DataFrame:
    """Compute ``size`` in words, a uniform ``draw``, and ``key``, a non-null join key that sorts like the source."""
    key = coalesce(concat(lit("="), "source"), lit("null"))
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    draw = (
        shiftrightunsigned(xxhash64("doc_id", "text", lit(config.seed)), 12) + 0.5
    ) / 2**52
    return docs.select(
        "doc_id",
        "source",
        key.alias("key"),
        size.alias("size"),
        draw.alias("draw"),
        *extra_cols,
    )


def _fit_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> MaterialisedTable:
    """Return one row per source with its ``target``, ``tilt`` and rounding ``cutoffs``."""
    histogram = MaterialisedTable.of(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("n_alike"))
    ).rows
    totals = F.sum(col("n_alike") * col("size")).alias("source_size"), F.sum(
        "n_alike"
    ).alias("n_docs")
    plan = _solve_tilts(
        histogram,
        _with_targets(
            MaterialisedTable.of(histogram.groupBy("key").agg(*totals)), config
        ),
        config,
    )
    for fit_fraction in ROUNDING_PASSES:
        plan = _apply_rounding_pass(doc_sizes, plan, config, fit_fraction)
    return plan


def _with_targets(sources: MaterialisedTable, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    weighted = MaterialisedTable.of(_with_weights(sources, config.weights)).rows
    weight = col("weight")
    limit = config.max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = limit <= level * weight
        remaining_budget = config.budget * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_level = weighted.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return weighted.withColumn("target", least(limit, level * weight)).drop(
                "weight"
            )
        level = next_level


def _with_weights(
    sources: MaterialisedTable, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_key = {
            "null" if source is None else f"={source}": weight
            for source, weight in weights.items()
        }
        weight = try_element_at(
            collection_literal(weights_by_key, "map<string, double>"), "key"
        )
        return sources.rows.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_exclusive_cumsum(
        sources.rows, "rank", lit(1), order_by=["key"], n_rows=sources.n_rows
    )
    weight = collection_literal(list(weights), "array<double>")[
        col("rank") % len(weights)
    ]
    return ranked.withColumn("weight", weight).drop("rank")


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, config: MixConfig
) -> MaterialisedTable:
    """Minimise the dual by Newton's method, for all sources at once, with one aggregation per iteration.

    The gradient is the expected word count minus the target. The Hessian is diagonal because each document has one
    source. If a step would leave the root's bracket, which the copy limit can cause, fall back to bisection.
    The result also includes ``room``: the remaining word budget after all rates are rounded down.
    """
    target, tilt, low, high = (col(name) for name in ("target", "tilt", "low", "high"))
    # Even a one-word document reaches the copy limit at max_tilt, and falls below the source's average rate at min_tilt.
    max_tilt = math.log(config.max_copies) + 1
    min_tilt = least(
        lit(0.0), coalesce(log(try_divide(target, "source_size")), lit(-1000.0))
    )
    initial_tilt = (
        when(target <= 0, min_tilt)
        .when(target >= config.max_copies * col("source_size"), max_tilt)
        .otherwise(0.0)
    )
    state = MaterialisedTable.of(
        sources.withColumns(
            {"next_tilt": initial_tilt, "low": min_tilt, "high": lit(max_tilt)}
        )
    )

    n_words = col("n_alike") * col("size")
    rate = _sampling_rate(config)
    agg_exprs = (
        (F.sum(n_words * rate) - target).alias("gradient"),
        F.sum(
            when((rate < config.max_copies) | (tilt <= 0), rate * n_words * col("size"))
        ).alias("hessian"),
        (target - F.sum(n_words * floor(rate))).alias("room"),
    )
    gradient = col("gradient")
    has_converged = F.abs(gradient) <= greatest(
        lit(TOLERANCE_WORDS), RELATIVE_TOLERANCE * target
    )
    bracket = {
        "low": when(gradient < 0, tilt).otherwise(low),
        "high": when(gradient > 0, tilt).otherwise(high),
    }
    newton = tilt - try_divide(gradient, "hessian")
    next_tilt = (
        when(has_converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_ITERATIONS):
        df = state.join_to(histogram, ["key"]).withColumn("tilt", col("next_tilt"))
        stats = df.groupBy(*sources.columns, "tilt", "low", "high").agg(*agg_exprs)
        # Round to single precision to drop the low-order digits, which vary with summation order.
        state = MaterialisedTable.of(
            stats.withColumns(bracket).withColumn(
                "next_tilt", next_tilt.cast("float").cast("double")
            )
        )
        if state.rows.where(~has_converged & (col("next_tilt") != tilt)).isEmpty():
            cutoffs = array().cast("array<struct<priority double, size double>>")
            return MaterialisedTable.of(
                state.rows.select(
                    *sources.columns, "tilt", "room", cutoffs.alias("cutoffs")
                )
            )
    raise ArithmeticError(
        f"entropy balancing did not converge in {MAX_ITERATIONS} iterations"
    )


def _sampling_rate(config: MixConfig) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(config.max_copies)))


def _with_copies(
    doc_sizes: DataFrame, plan: MaterialisedTable, config: MixConfig
) -> DataFrame:
    """Add ``rate``, ``copies`` and ``priority``, the order in which a source's rates are rounded up.

    The priority compares the odds of the document's draw with those of its rate's fractional part, so the probability
    of rounding up is close to that fraction (Rosén, "On sampling with probability proportional to size", 1997).
    """
    df = plan.join_to(doc_sizes, ["key"]).withColumn("rate", _sampling_rate(config))
    draw = col("draw")
    fraction = col("rate") - floor("rate")
    df = df.withColumn(
        "priority",
        draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)),
    )
    rounds_up = exists(
        "cutoffs",
        lambda cutoff: (col("priority") < cutoff["priority"])
        & (col("size") <= cutoff["size"]),
    )
    return df.withColumn(
        "copies", when(rounds_up, ceil("rate")).otherwise(floor("rate"))
    )


def _apply_rounding_pass(
    doc_sizes: DataFrame,
    plan: MaterialisedTable,
    config: MixConfig,
    fit_fraction: float,
) -> MaterialisedTable:
    """Round up documents that fit a source's remaining budget, in priority order, until one no longer fits.

    The cutoff is found in two steps, first across about √n priority ranges and then within one range, so each window
    partition holds at most about the square root of a source's row count.
    """
    remaining = col("room")
    n_words = col("words")
    n_before = col("before")
    df = _with_copies(doc_sizes, plan, config)
    df = df.where(
        (col("copies") < col("rate")) & (col("size") <= remaining / fit_fraction)
    )
    df = df.withColumn("range", floor(col("priority") * sqrt("n_docs")))

    ranges = df.groupBy("key", "room", "range").agg(F.sum("size").alias("words"))
    window = Window.partitionBy("key").orderBy("range")
    ranges = ranges.withColumns(
        {
            "before": F.sum(n_words).over(window) - n_words,
            "next": lead("range").over(window),
        }
    )
    cutoff_ranges = ranges.where(
        (n_before <= remaining)
        & ((remaining < n_before + n_words) | col("next").isNull())
    )

    in_range = MaterialisedTable.of(
        cutoff_ranges.select("key", "range", "before")
    ).join_to(df, ["key", "range"], "inner")
    in_range = in_range.groupBy("key", "room", "before", "priority").agg(
        F.sum("size").alias("words")
    )
    in_range = in_range.withColumn(
        "before", n_before + F.sum(n_words).over(window.orderBy("priority")) - n_words
    )
    fits_budget = n_before + n_words * fit_fraction <= remaining
    above_max_priority = F.max("priority") * (1 + 2**-52)
    new_cutoffs = in_range.groupBy("key").agg(
        coalesce(F.min(when(~fits_budget, col("priority"))), above_max_priority).alias(
            "priority"
        ),
        coalesce(F.min(when(~fits_budget, n_before)), F.max(n_before + n_words)).alias(
            "added"
        ),
    )
    cutoff = struct(
        coalesce("priority", lit(0.0)).alias("priority"),
        (remaining / fit_fraction).alias("size"),
    )
    updates = {
        "cutoffs": array_append("cutoffs", cutoff),
        "room": remaining - coalesce("added", lit(0)),
    }
    return MaterialisedTable.of(
        plan.rows.join(new_cutoffs, "key", "left")
        .withColumns(updates)
        .select(*plan.rows.columns)
    )
