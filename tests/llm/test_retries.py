"""Check that results and output files are unchanged when tasks fail midway and are retried, as after executor loss."""

import multiprocessing
import random
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark import TaskContext

from basketcast.llm import shards, warc
from basketcast.llm.near_duplicates import near_duplicate_groups
from basketcast.runtime import build_session
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import documents, apply_random_edits, generate_text


def inject_transient_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_with_retries(folder):
    def write_ids(batches, stream):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        stream.write(bytes(ids[:2]))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        stream.write(bytes(ids[2:]))
        return {"n_ids": len(ids)}

    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.shuffle.partitions": "2",
    }
    spark = build_session(
        "local[3,2]", spark_conf | {"spark.ui.showConsoleProgress": "false"}
    )
    spark.sparkContext.setLogLevel("OFF")
    try:
        rng = random.Random(15)
        texts = [generate_text(rng, 300) for _ in range(4)]
        docs = inject_transient_failure(
            documents(spark, [*texts, texts[0], apply_random_edits(rng, texts[1], 1)])
        )
        pages = docs.selectExpr(
            "doc_id AS page_id",
            "'https://example.org/' || doc_id AS url",
            "text AS html",
        )
        warc.write_archives(warc.pages_to_captures(pages), f"{folder}/archives")
        records = warc.resolve_revisits(warc.read_records(spark, f"{folder}/archives"))
        return (
            shards.write_shards(
                spark.range(10, numPartitions=2), f"{folder}/ids", ".bin", write_ids
            ),
            collect_sorted_tuples(records, "page_id", "refers_to"),
            collect_sorted_tuples(
                near_duplicate_groups(docs), "doc_id", "component_id"
            ),
        )
    finally:
        spark.stop()


def test_task_retries_do_not_lose_or_duplicate_data(tmp_path):
    # Use a subprocess: the shared session does not retry failed tasks, and a process can have only one SparkContext.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        manifest, records, groups = pool.submit(
            run_with_retries, str(tmp_path)
        ).result()
    assert [shard["n_ids"] for shard in manifest] == [5, 5]
    assert b"".join(
        Path(tmp_path, "ids", shard["name"]).read_bytes() for shard in manifest
    ) == bytes(range(10))
    assert records == [(0, 4), *((page_id, None) for page_id in range(1, 6))]
    assert groups == list(enumerate([0, 1, 2, 3, 0, 1]))
