"""Cluster near-duplicate documents, generating candidates with HyperMinHash LSH and verifying them on full shingle sets.

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. Documents whose registers match in a band share a bucket. The smallest id in a bucket is its pivot, and all
   buckets of one pivot form a neighbourhood. Each set is shuffled once per neighbourhood, not once per band or pair.
3. Each neighbourhood is split into blocks of bounded size. Within a block, candidates that are not yet connected
   are filtered by estimated similarity and then verified exactly. Each task emits only a spanning forest.
4. In an oversized neighbourhood, cross-block comparisons run only for documents that are still outside its largest
   component and share enough shingles to have a match. No candidate is dropped because of neighbourhood size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    to_json,
    when,
    xxhash64,
)

from basketcast.llm import hyperminhash
from basketcast.llm.components import connected_components
from basketcast.llm.ragged import RaggedArray
from basketcast.llm.tables import MaterialisedTable, nest_rows
from basketcast.llm.words import shingle_sets, struct_array, make_text_udf
from basketcast.operators.joins import lookup_join
from basketcast.runtime import materialise

BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 2_000_000


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least
    ``threshold``. There are no false positives, and the false negative rate at the threshold is about two per million.

    A text shorter than ``shingle_words`` yields one shingle of all its words. Null or wordless text has no shingles
    and never matches. Rows that share a ``doc_id`` count as one document with the edges of all their texts.
    A row with a null ``doc_id`` never matches and is kept with a null ``component_id``. Other columns are ignored.
    """
    sketches, components = _NearDuplicateFinder(
        Fraction(str(threshold)), shingle_words
    ).run(docs)
    df = components.join_to(sketches.select("doc_id", "n_shingles"), ["doc_id"])
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return df.select(
        "doc_id", "n_shingles", component_id, col("component_id").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns. Identical rows are deduplicated."""
    groups = near_duplicate_groups(docs, threshold, shingle_words)
    id_counts = groups.groupBy("doc_id", "kept").agg(count("*").alias("n_rows"))
    duplicate_ids = MaterialisedTable.of(
        id_counts.where(~col("kept") | (col("n_rows") > 1)).select("doc_id", "kept")
    )
    df = duplicate_ids.join_to_wide(nest_rows(docs, "doc_id"), ["doc_id"])
    if duplicate_ids.rows.where("kept").isEmpty():
        return df.where(col("kept").isNull()).select("row.*")
    unique_docs = df.where(col("kept").isNull() & col("doc_id").isNotNull())
    possible_duplicates = df.where(col("kept") | col("doc_id").isNull())
    deduplicated = possible_duplicates.withColumn(
        "content", sha2(to_json("row"), 256)
    ).dropDuplicates(["content"])
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


@dataclass(frozen=True)
class _NearDuplicateFinder:
    threshold: Fraction
    shingle_words: int

    def run(self, docs: DataFrame) -> tuple[DataFrame, MaterialisedTable]:
        """Return each row's sketch, and the component of each document except the smallest id in each component."""
        docs = docs.select(col("doc_id").cast("bigint"), "text")
        sketch_udf = make_text_udf(
            docs.sparkSession,
            self._sketch,
            "n_shingles bigint, digest binary, bands array<bigint>",
        )
        sketches = materialise(
            docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )

        eligible = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        id_bounds = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicate_digests = MaterialisedTable.of(
            id_bounds.where(col("first") < col("last")).drop("last")
        )
        exact_edges = duplicate_digests.join_to(
            eligible.select("digest", "doc_id"), ["digest"], "inner"
        ).drop("digest")
        deduplicated = duplicate_digests.join_to(eligible, ["digest"]).where(
            col("doc_id") == coalesce("first", "doc_id")
        )

        members = _build_neighbourhoods(
            deduplicated.where(self._reaches(col("n_shingles"), col("n_shingles") + 1))
        )
        candidates = (
            MaterialisedTable.of(members.select("doc_id").distinct())
            .join_to_wide(docs, ["doc_id"], "semi")
            .distinct()
        )
        profile_udf = make_text_udf(
            docs.sparkSession, self._profile, "registers binary, shingles array<bigint>"
        )
        profiles = candidates.select(
            "doc_id", profile_udf("text").alias("profile")
        ).select("doc_id", "profile.*")
        return sketches, connected_components(
            self._links(members, materialise(profiles)).union(exact_edges)
        )

    def _links(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return enough verified edges to connect every similar pair of documents in a bucket."""
        block_counts = members.groupBy("pivot").agg(
            _required_block_count(lit(True)).alias("n_blocks")
        )
        oversized = MaterialisedTable.of(block_counts.where(col("n_blocks") > 1))
        n_blocks = coalesce("n_blocks", lit(1))
        pivot_blocks = when(
            col("doc_id") == col("pivot"), sequence(lit(0), n_blocks - 1)
        )
        assignments = oversized.join_to(members, ["pivot"]).withColumn(
            "component_id", col("doc_id")
        )
        assignments = assignments.withColumn(
            "block", explode(pivot_blocks.otherwise(array(_assign_block(n_blocks))))
        )
        edges = self._compare_blocks(
            assignments.withColumn("other_block", col("block")), profiles
        )
        if not oversized.n_rows:
            return edges

        components = connected_components(edges)
        candidates = self._without_loners(
            oversized.join_to(members, ["pivot"], "semi"), profiles
        )
        candidates = components.join_to(candidates, ["doc_id"])
        candidates = materialise(
            candidates.withColumn("component_id", coalesce("component_id", "doc_id"))
        )
        return components.rows.union(
            self._compare_blocks(_candidate_block_pairs(candidates), profiles)
        )

    def _without_loners(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Prune documents with too many unique shingles to match another member, e.g. those sharing only a passage."""
        sets = profiles.join(members.select("doc_id").distinct(), "doc_id", "semi")
        shingles = sets.select(
            "doc_id",
            array_size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        doc_frequencies = shingles.groupBy("shingle").agg(
            count("*").alias("n_holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("n_shingles"),
        )
        unique_counts = (
            doc_frequencies.where(col("n_holders") == 1)
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        unmatchable = unique_counts.where(
            ~self._reaches(col("n_shingles") - col("count"), col("n_shingles"))
        )
        duplicate_ids = sets.groupBy("doc_id").count().where(col("count") > 1)
        return members.join(
            unmatchable.join(duplicate_ids, "doc_id", "anti"), "doc_id", "anti"
        )

    def _compare_blocks(self, assignments: DataFrame, profiles: DataFrame) -> DataFrame:
        """Compare each document in ``block`` with the documents in ``other_block`` and return the verified edges."""
        tile_cols = least("block", "other_block").alias("lower"), greatest(
            "block", "other_block"
        ).alias("upper")
        df = assignments.select(
            "pivot", *tile_cols, "block", "doc_id", "component_id", "bands"
        )
        tiles = df.join(profiles.hint("merge"), "doc_id").groupBy(
            "pivot", "lower", "upper"
        )
        return tiles.applyInArrow(
            lambda tile: self._spanning_forest(tile),
            "doc_id bigint, component_id bigint",
        )

    def _spanning_forest(self, tile: pa.Table) -> pa.Table:
        """Merge the components in a tile (a block pair) along verified edges, highest estimated similarity first."""
        old_labels, bands, blocks = (
            tile[name].to_numpy() for name in ("component_id", "bands", "block")
        )
        sets = RaggedArray.from_lists(tile["shingles"].combine_chunks())
        sets = sets.with_values(sets.values.view(np.uint64))
        registers = (
            RaggedArray.from_texts(tile["registers"].combine_chunks())
            .values.view("<u2")
            .reshape(len(sets), -1)
        )
        is_same_block = tile["lower"][0] == tile["upper"][0]
        sizes, labels = sets.lengths, old_labels.copy()
        for i in range(1, len(sets)):
            needs_comparison = (labels[:i] != labels[i]) & (
                is_same_block | (blocks[:i] != blocks[i])
            )
            candidates = np.flatnonzero(needs_comparison & (bands[:i] & bands[i] != 0))
            candidates = candidates[
                self._reaches(
                    np.minimum(sizes[candidates], sizes[i]),
                    np.maximum(sizes[candidates], sizes[i]),
                )
            ]
            if not len(candidates):
                continue
            estimates, n_used = hyperminhash.estimate_jaccard(
                registers[i], sizes[i], registers[candidates], sizes[candidates]
            )
            is_plausible = estimates >= hyperminhash.estimate_lower_bound(
                float(self.threshold), n_used
            )
            for j in candidates[is_plausible][
                np.argsort(-estimates[is_plausible])
            ].tolist():
                if labels[j] != labels[i] and self._are_similar(sets[i], sets[j]):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    labels[labels == max_label] = min_label
        _, first_indices = np.unique(old_labels, return_index=True)
        merged = first_indices[labels[first_indices] != old_labels[first_indices]]
        return pa.table({"doc_id": old_labels[merged], "component_id": labels[merged]})

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self._reaches(n_shared, len(left) + len(right) - n_shared)

    def _reaches(self, numerator, denominator):
        """Check numerator / denominator >= threshold in integer arithmetic. Accepts scalars, arrays and columns."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _sketch(self, texts: RaggedArray) -> pa.StructArray:
        sets = shingle_sets(texts, self.shingle_words)
        banding = hyperminhash.LshBanding.for_threshold(float(self.threshold))
        keys = banding.keys(hyperminhash.compute_registers(sets))
        return struct_array(
            n_shingles=sets.lengths,
            digest=pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ]
            ),
            bands=RaggedArray.from_lengths(
                keys.ravel(), np.full(len(sets), banding.n_bands)
            ).to_lists(),
        )

    def _profile(self, texts: RaggedArray) -> pa.StructArray:
        sets = shingle_sets(texts, self.shingle_words)
        registers = pa.array(
            [
                row.tobytes()
                for row in hyperminhash.compute_registers(sets).astype("<u2")
            ]
        )
        return struct_array(registers=registers, shingles=sets.to_lists())


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per pivot and member, including the pivot. ``bands`` is a bitmask of their shared buckets."""
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", posexplode("bands").alias("band", "bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n_members")
    )
    shared_buckets = buckets.where(col("n_members") > 1).select("bucket", "pivot")
    members = lookup_join(
        doc_buckets, materialise(shared_buckets), ["bucket"], "inner"
    ).groupBy("pivot", "doc_id")
    band_mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), col("band")))
    return materialise(
        members.agg(band_mask.alias("bands"), F.max("n_shingles").alias("n_shingles"))
    )


def _candidate_block_pairs(members: DataFrame) -> DataFrame:
    """Assign each neighbourhood's members to block pairs, skipping pairs entirely within its largest component."""
    sizes = members.groupBy("pivot", "component_id").count()
    largest = MaterialisedTable.of(
        sizes.groupBy("pivot").agg(max_by("component_id", "count").alias("largest"))
    )
    members = largest.join_to(members, ["pivot"])
    is_unmerged = col("component_id") != col("largest")
    counts = _required_block_count(is_unmerged).alias("n_stray"), _required_block_count(
        ~is_unmerged
    ).alias("n_settled")
    n_unmerged = col("n_stray")
    n_merged = col("n_settled")
    members = MaterialisedTable.of(
        members.groupBy("pivot").agg(*counts).where(n_unmerged > 0)
    ).join_to(members, ["pivot"], "inner")
    block = when(is_unmerged, _assign_block(n_unmerged)).otherwise(
        n_unmerged + _assign_block(n_merged)
    )
    n_pairs = when(is_unmerged, n_unmerged + n_merged).otherwise(n_unmerged)
    return members.withColumn("block", block).withColumn(
        "other_block", explode(sequence(lit(0), n_pairs - 1))
    )


def _required_block_count(condition: Column) -> Column:
    n_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(count_if(condition) / BLOCK_DOCUMENTS, n_shingles / BLOCK_SHINGLES)
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), n_blocks)
