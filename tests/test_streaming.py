"""Streaming results must not depend on how rows arrive, or on restarts."""

import random

import pytest

from basketcast.sources.schemas import PAIR_KEY, PURCHASES, InputError
from basketcast.streaming import jobs
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.folders import (
    STORED_SCHEMAS,
    parse_timestamp,
    make_edge_case_tables,
    read_csv_pairs,
    make_example_tables,
    write_folder,
    write_rows,
)
from tests.parallel import run_cases_concurrently
from tests.test_sql_agreement import JOB_TO_SQL

STREAMED_TABLES = ("purchase_batches", "service_requests")
STREAMING_JOBS = [job for job in JOB_TO_SQL if job.__module__ == jobs.__name__]


class StreamingSourceSimulator:
    """A data folder whose streamed tables arrive shuffled, in three parts."""

    def __init__(self, folder):
        self.folder = folder
        self.tables = make_edge_case_tables()
        at_rest = {
            name: rows
            for name, rows in self.tables.items()
            if name not in STREAMED_TABLES
        }
        self.path = write_folder(folder, at_rest)
        for name in STREAMED_TABLES:
            random.Random(2).shuffle(self.tables[name])

    def deliver(self, *parts):
        for name in STREAMED_TABLES:
            for part in parts:
                path = self.folder / f"{name}.parquet/{part}.parquet"
                write_rows(path, STORED_SCHEMAS[name], self.tables[name][part::3])


@pytest.fixture(scope="module")
def after_restarts(request, spark, tmp_path_factory):
    """Each job's final rows and data folder after three runs, of which the second is cut short."""
    folder = tmp_path_factory.mktemp("restarts")

    def run(job):
        arrivals = StreamingSourceSimulator(folder / job.__name__ / "data")
        out = folder / job.__name__ / "out"
        assert job(spark, arrivals.path, out_dir=out).isEmpty() == (
            job is not jobs.stream_weekly_purchases
        )
        arrivals.deliver(0, 1)
        job(spark, arrivals.path, out_dir=out, files_per_step=1)
        # Without its commit mark the last step counts as cut short after its writes, and runs again.
        (commit,) = out.glob("*/checkpoint/commits/1")
        commit.unlink()
        commit.with_name(".1.crc").unlink(missing_ok=True)
        arrivals.deliver(2)
        return job(spark, arrivals.path, out_dir=out).toArrow(), arrivals.path

    return run_cases_concurrently(
        request, test_rows_in_pieces_with_a_repeated_step_give_the_batch_result, run
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_rows_in_pieces_with_a_repeated_step_give_the_batch_result(
    request, after_restarts, job
):
    rows, data_dir = after_restarts[request.node.nodeid].result()
    assert_same_rows(rows, run_sql(JOB_TO_SQL[job], data_dir))


def test_each_prediction_file_is_complete_after_its_last_piece(spark, tmp_path):
    arrivals = StreamingSourceSimulator(tmp_path / "data")
    arrivals.deliver(0, 1, 2)
    pairs = jobs.stream_score_batches(
        spark, arrivals.path, out_dir=tmp_path, files_per_step=2
    )
    for number in (0, 1, 2, 5, 10):
        written = read_csv_pairs(
            tmp_path / f"scoring/predictions/pares_pred_batch_t{number}.csv"
        )
        assert written == collect_sorted_tuples(
            pairs.where(f"batch_no = {number}"), *PAIR_KEY
        )


def test_every_line_is_landed_or_set_aside_with_its_reason(
    spark, awkward_dir, tmp_path
):
    jobs.stream_ingest_batches(spark, awkward_dir, tmp_path)
    outcomes = dict(
        spark.read.parquet(f"{tmp_path}/ingest/lines")
        .groupBy("outcome")
        .count()
        .collect()
    )
    assert sum(outcomes.values()) == len(make_edge_case_tables()["purchase_batches"])
    incomplete = {
        "missing_customer",
        "missing_product",
        "missing_date",
        "missing_items",
    }
    assert set(outcomes) == {"accepted", "stray_file", *incomplete}


def test_each_incomplete_request_is_refused_once(spark, awkward_dir, tmp_path):
    jobs.stream_predict_requests(spark, awkward_dir, out_dir=tmp_path)
    log = make_edge_case_tables()["service_requests"]
    incomplete = {
        (number, 422)
        for number, _, route, *ids, _ in log
        if route == "predict_single" and None in ids
    }
    assert incomplete
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/requests/refusals"), "request_id", "status"
    ) == sorted(incomplete)


def test_loose_batch_files_are_streamed_too(spark, tmp_path):
    lines = [row[1:] for row in make_example_tables()["purchase_batches"]]
    for name in (
        "batch_t1.parquet",
        "batch_t2.parquet/part-0.parquet",
        "batch_t3_copy.parquet",
    ):
        write_rows(tmp_path / name, PURCHASES | {"purchase_date": "bigint"}, lines)
    verdicts = jobs.stream_drift_monitor(spark, str(tmp_path))
    assert collect_sorted_tuples(verdicts, "batch_no", "new_mean", "drift") == [
        (1, 3.0, True),
        (2, 3.0, True),
    ]


def test_a_file_with_timestamp_dates_counts_and_a_half_written_stray_is_skipped(
    spark, tmp_path
):
    folder = tmp_path / "weekly data"
    write_folder(folder, make_example_tables())
    write_rows(
        folder / "batch_t2.parquet",
        PURCHASES,
        [(1, 10, 300, parse_timestamp("2025-01-08T09:30"), 12.0)],
    )
    # A file that is cut short on purpose.
    (folder / "batch_t2_copy.parquet").write_bytes(b"PAR1 half")
    accepted = jobs.stream_ingest_batches(spark, str(folder)).where("batch_no = 2")
    assert collect_sorted_tuples(accepted, "purchase_date", "items") == [
        (parse_timestamp("2025-01-08T09:30"), 12.0)
    ]
    assert (
        sum(
            row["items"]
            for row in jobs.stream_weekly_purchases(spark, str(folder)).collect()
        )
        == 10 + 9 + 12
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_a_missing_data_folder_is_an_error(spark, tmp_path, job):
    with pytest.raises(InputError, match="misspelt"):
        job(spark, str(tmp_path / "misspelt"))
