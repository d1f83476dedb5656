"""Allow or block pages by URL, using explicit rules first and then a tree of path templates learned per host.

The tree is built level by level for all hosts at once, using only DataFrame functions:

1. Numbers and long hexadecimal ids in a segment are replaced by the wildcards ``{n}`` and ``{id}``.
2. A segment gets its own branch only if enough labelled pages show that its bad-page rate differs from that of
   its siblings. All other segments are merged into the ``*`` branch, along with their subtrees.
3. A node's purity is its bad-page rate, smoothed towards its parent's purity (the corpus purity for a host).

As a result, a few labelled pages can block all of ``/tag/*/{n}``, while a single bad page blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from basketcast.llm.tables import MaterialisedTable
from basketcast.runtime import materialise, union_all

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# URL keywords that indicate gambling, pharmacy, adult and advertising spam.
SPAM_WORDS = (
    "ads",
    "adserver",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Hyperparameters of the path template tree.

    A separate branch requires ``min_labelled`` labelled pages and a chi-squared statistic of ``min_chi_squared``
    (p = 0.01 by default). The parent's purity is a prior with the weight of ``smoothing`` pages. Templates with a
    purity of at least ``reject_purity`` are blocked. At ``max_depth``, the rest of the path is a single segment.
    """

    min_labelled: int = 3
    min_chi_squared: float = 6.63
    smoothing: float = 4.0
    reject_purity: float = 0.7
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row.

    ``is_bad`` is a label expression over ``pages``, null for unlabelled rows. The longest matching rule sets the
    verdict, with ties going to block rules. Unmatched URLs fall back to the tree, which blocks nothing without labels.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path continues
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Every row gets a verdict and counts as a
    page, even if its id is null or duplicated.
    """
    host = translate(
        coalesce(regexp_extract("url", "://([^/?#]*)", 1), lit("")), _UPPER, _LOWER
    )
    path = coalesce(regexp_extract("url", "://[^/?#]*([^?#]*)", 1), lit(""))
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_bad.alias("is_bad")
    )
    urls = materialise(urls.withColumn("shape", _normalise_path(col("path"))))
    scored = (
        MaterialisedTable.of(_fit_templates(urls, config))
        .join_to(urls, ["host", "shape"])
        .withColumn("rule", _longest_matching_rule(rules))
    )
    tree_verdict = when(col("purity") >= config.reject_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("rule.verdict", tree_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "template",
        "purity",
    )


def looks_like_spam(url: Column, html: Column, max_symbol_ratio: float = 0.1) -> Column:
    """Return a weak label for unreviewed pages: true for a spam word in the URL or a high symbol ratio in the text.

    The label is null if the page has no text and its URL has no spam word.
    """
    has_spam_word = url.rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*+>|&#?\w++;", ""
    )
    n_symbols = regexp_count(text, lit("[#*$%|!]"))
    return when(has_spam_word, True).otherwise(
        try_divide(n_symbols, octet_length(text)) > max_symbol_ratio
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    match_exprs = (
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in ranked
    )
    return coalesce(*match_exprs, lit(None).cast("struct<name string, verdict string>"))


def _normalise_path(path: Column) -> Column:
    hex_id_pattern = "(?i)(?<![0-9a-z])([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![0-9a-z])"
    return regexp_replace(regexp_replace(path, hex_id_pattern, "{id}"), "[0-9]+", "{n}")


def _fit_templates(urls: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute the ``template`` and ``purity`` for each host and ``shape`` (normalised path).

    During the traversal, each row holds the counts of its current node.
    """
    counts = count("is_bad").alias("n_labelled"), count_if("is_bad").alias("n_bad")
    segments = F.slice(split("shape", "/", config.max_depth + 1), 2, config.max_depth)
    paths = MaterialisedTable.of(
        urls.groupBy("host", "shape").agg(*counts).withColumn("segments", segments)
    ).rows
    smoothed_bad_rate = F.sum("n_bad") / (F.sum("n_labelled") + config.smoothing)
    corpus_purity, depth = paths.agg(
        smoothed_bad_rate, F.max(array_size("segments"))
    ).first()

    frontier = paths.withColumns(
        {"template": lit(""), "purity": lit(corpus_purity or 0.0)}
    )
    level_results = []
    for level in range((depth or 0) + 1):
        if level:
            frontier = _extend_templates(
                frontier.where(array_size("segments") >= level), level, config
            )
        frontier = _with_node_counts(frontier, config)
        level_results.append(
            frontier.where(array_size("segments") == level).select(
                "host", "shape", "template", "purity"
            )
        )
    return union_all(level_results)


def _extend_templates(
    paths: DataFrame, level: int, config: TemplateTreeConfig
) -> DataFrame:
    """Append the next segment to each template, or ``*`` if it does not differ significantly from its siblings."""
    paths = paths.withColumn("segment", element_at("segments", level))
    branch_keys = ["host", "template", "segment"]
    sums = (F.sum(name).cast("double").alias(name) for name in ("n_labelled", "n_bad"))
    branches = paths.groupBy(*branch_keys, "node_labelled", "node_bad").agg(*sums)
    n, bad, node_n, node_bad = (
        col(name) for name in ("n_labelled", "n_bad", "node_labelled", "node_bad")
    )
    marginal_product = n * (node_n - n) * node_bad * (node_n - node_bad)
    chi_squared = try_divide(
        node_n * (bad * node_n - n * node_bad) ** 2, marginal_product
    )
    significant = branches.where(
        (n >= config.min_labelled) & (chi_squared >= config.min_chi_squared)
    )
    paths = MaterialisedTable.of(
        significant.select(*branch_keys, col("segment").alias("step"))
    ).join_to(paths, branch_keys)
    extended = concat("template", lit("/"), coalesce("step", lit("*")))
    return paths.withColumn("template", extended).drop(
        "segment", "step", "node_labelled", "node_bad"
    )


def _with_node_counts(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add label counts per host and template, and update ``purity`` using the parent's value as the prior."""
    sums = F.sum("n_labelled").alias("node_labelled"), F.sum("n_bad").alias("node_bad")
    paths = MaterialisedTable.of(paths.groupBy("host", "template").agg(*sums)).join_to(
        paths, ["host", "template"]
    )
    purity = (col("node_bad") + config.smoothing * col("purity")) / (
        col("node_labelled") + config.smoothing
    )
    return materialise(paths.withColumn("purity", purity))
