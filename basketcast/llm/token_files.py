"""Read and write a corpus as a single stream of token ids stored in Simple-8b files.

A file is a sequence of frames, each containing whole documents. A frame consists of little-endian 64-bit integers:

    header     magic number, followed by the lengths of the seven arrays
    doc_ids    one per document, with nulls stored as 0
    has_id     validity bitmap for doc_ids, one bit per document
    offsets    start offset of each document's token ids, plus the final end offset
    slots      block offsets, followed by the packed words
    escapes    block offsets, followed by the packed words

The directory's manifest lists the files in order, with their document and token counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64

from basketcast.llm import shards
from basketcast.llm.memory import release_unused
from basketcast.llm.ragged import RaggedArray, lengths_to_offsets
from basketcast.llm.simple8b import PackedIds
from basketcast.llm.tokenizing import BATCH_BYTES, Vocabulary
from basketcast.shipping import ship_package
from basketcast.sources import files
from basketcast.sources.files import Record

MAGIC = int.from_bytes(b"S8BTOK01", "little")
FRAME_IDS = 1 << 20

_N_ARRAYS = 7


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    n_files: int | None = None,
) -> list[Record]:
    """Tokenize each text, append ``end_id``, and write the tokens to a new directory in ascending ``doc_id`` order.

    Rows are range-partitioned into ``n_files`` partitions (Spark's shuffle partition count by default), and each task
    sorts and writes one partition. Null text is treated as empty and produces only ``end_id``. Null ids sort first.
    Rows with duplicate ids, such as upsampled copies in a data mix, are all written, ordered by text hash. Empty
    input produces a directory with no shards.
    """
    vocab = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer_path))

    def write_file(
        batches: Iterator[pa.RecordBatch], stream: BinaryIO
    ) -> dict[str, int]:
        n_docs = n_ids = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in RaggedArray.from_texts(batch["text"]).batches(BATCH_BYTES):
                for ids in (
                    vocab.value.encoder.encode(texts)
                    .padded(1, end_id)
                    .batches(FRAME_IDS)
                ):
                    Frame(
                        doc_ids[: len(ids)], ids.offsets, PackedIds.encode(ids.values)
                    ).write(stream)
                    doc_ids = doc_ids[len(ids) :]
                    n_docs = n_docs + len(ids)
                    n_ids = n_ids + len(ids.values)
        return {"n_docs": n_docs, "n_ids": n_ids}

    # The last sort key lets identical rows be split across partitions; their order does not affect the output.
    sort_keys = {
        "doc_id": col("doc_id").cast("bigint"),
        "content": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    df = docs.select(
        *(key.alias(name) for name, key in sort_keys.items()),
        make_valid_utf8("text").alias("text"),
    )
    partitioned = (
        df.repartitionByRange(n_files, *sort_keys)
        if n_files
        else df.repartitionByRange(*sort_keys)
    )
    return shards.write_shards(
        partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text"),
        output_dir,
        ".s8b",
        write_file,
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of little-endian uint32 token ids, readable with ``numpy.frombuffer``.
    """
    manifest = shards.read_manifest(spark, input_dir)
    input_uri = files.qualify_path(spark, input_dir)
    names = [shard["name"] for shard in manifest]
    starts = lengths_to_offsets(np.array([s["n_ids"] for s in manifest], int))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_idx in (
            file_idx for batch in batches for file_idx in batch["id"].to_pylist()
        ):
            start = starts[file_idx]
            with shards.open_stream(f"{input_uri}/{names[file_idx]}") as stream:
                while frame := Frame.read(stream):
                    ids = frame.documents()
                    columns = (
                        frame.doc_ids,
                        start + ids.offsets[:-1],
                        ids.lengths,
                        ids.to_binaries().cast(pa.binary()),
                    )
                    yield pa.record_batch(
                        list(columns), ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += len(ids.values)
            if start != starts[file_idx + 1]:
                raise ValueError(
                    f"{names[file_idx]} does not hold as many ids as the manifest says"
                )
        release_unused()

    ship_package(spark)
    file_indices = spark.range(len(names), numPartitions=max(len(names), 1))
    return file_indices.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents. The tokens of document ``i`` are ``ids.decode(offsets[i], offsets[i + 1])``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    ids: PackedIds

    def documents(self) -> RaggedArray:
        return RaggedArray(
            self.ids.decode(0, self.offsets[-1]).astype("<u4", copy=False), self.offsets
        )

    def write(self, stream: BinaryIO) -> None:
        has_id = np.packbits(
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
        )
        has_id = np.pad(has_id, (0, -len(has_id) % 8)).view("<u8")
        slots, escapes = self.ids.slots, self.ids.escapes
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        arrays = (
            doc_ids,
            has_id,
            self.offsets,
            slots.offsets,
            slots.values,
            escapes.offsets,
            escapes.values,
        )
        for array in (np.array([MAGIC, *map(len, arrays)]), *arrays):
            stream.write(array.astype("<u8", copy=False).tobytes())

    @classmethod
    def read(cls, stream: BinaryIO) -> Frame | None:
        """Read the next frame from the stream, or return None at EOF."""
        magic = stream.read(8)
        if not magic:
            return None
        if int.from_bytes(magic, "little") != MAGIC:
            raise ValueError("this is not the start of a frame of token ids")
        arrays = [
            _read_int64_array(stream, length)
            for length in _read_int64_array(stream, _N_ARRAYS).tolist()
        ]
        doc_ids, has_id, offsets, slot_offsets, slots, escape_offsets, escapes = arrays
        null_mask = (
            np.unpackbits(has_id.view(np.uint8), count=len(doc_ids), bitorder="little")
            == 0
        )
        ids = PackedIds(
            RaggedArray(slots.view("<u8"), slot_offsets),
            RaggedArray(escapes.view("<u8"), escape_offsets),
        )
        return cls(pa.array(doc_ids, mask=null_mask), offsets, ids)


def _read_int64_array(stream: BinaryIO, count: int) -> np.ndarray:
    data = stream.read(8 * count)
    if len(data) < 8 * count:
        raise ValueError("a file of token ids is cut short")
    return np.frombuffer(data, "<i8")
