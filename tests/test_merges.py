"""Incrementally merged tables must match a full rebuild."""

import pytest
from pyspark.sql import DataFrameWriter

from basketcast.plans import panels, panels_sql
from basketcast.plans import shared_sql as sql
from basketcast.sources import tables
from basketcast.sources.files import Journal
from basketcast.sources.schemas import PANEL_KEY
from tests.comparison import assert_same_rows, run_sql
from tests.folders import (
    make_edge_case_tables,
    get_file_mtimes,
    millis,
    make_example_tables,
    write_folder,
)
from tests.stops import stopped_at

MERGE_JOB_TO_SQL = {
    panels.merge_weekly_purchases: panels_sql.MERGED_WEEKLY_SALES,
    panels.update_dense_panel: panels_sql.DENSE_PANEL_CHANGES,
}


def write_edge_case_data_without_batches(data_dir, *batch_names):
    input_tables = make_edge_case_tables()
    batch_rows = [
        row for row in input_tables["purchase_batches"] if row[0] not in batch_names
    ]
    return write_folder(data_dir, input_tables | {"purchase_batches": batch_rows})


@pytest.mark.parametrize("job", MERGE_JOB_TO_SQL)
def test_merge_applies_new_batches_without_rewriting_other_partitions(
    spark, awkward_dir, tmp_path, job
):
    out_dir = tmp_path / "out"
    job(
        spark,
        write_edge_case_data_without_batches(
            tmp_path / "data", "batch_t5.parquet", "batch_t10.parquet"
        ),
        out_dir,
    )
    old_week_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(out_dir).items()
        if "week_start=2024-03" in str(path)
    }

    assert_same_rows(
        job(spark, awkward_dir, out_dir), run_sql(MERGE_JOB_TO_SQL[job], awkward_dir)
    )
    merged_mtimes = get_file_mtimes(out_dir)
    assert old_week_mtimes and old_week_mtimes.items() <= merged_mtimes.items()

    assert_same_rows(
        job(spark, awkward_dir, out_dir), run_sql(MERGE_JOB_TO_SQL[job], awkward_dir)
    )
    assert get_file_mtimes(out_dir) == merged_mtimes


@pytest.mark.parametrize("job", MERGE_JOB_TO_SQL)
def test_merge_reprocesses_modified_batches(spark, tmp_path, job):
    latest_row = ("batch_t2.parquet", 3, 10, 300, millis("2025-01-08"), 7.0)
    late_rows = [
        ("batch_t1.parquet", 3, 30, 204, millis("2024-12-24"), 100.0),
        ("batch_t2.parquet", 2, 10, 301, millis("2024-12-17"), 5.0),
    ]
    for day, added_rows in enumerate(
        ([latest_row], [latest_row, *late_rows], [latest_row, late_rows[1]])
    ):
        input_tables = make_example_tables()
        data_dir = write_folder(
            tmp_path / f"day{day}",
            input_tables
            | {"purchase_batches": input_tables["purchase_batches"] + added_rows},
        )
        assert_same_rows(
            job(spark, data_dir, tmp_path / "out"),
            run_sql(MERGE_JOB_TO_SQL[job], data_dir),
        )
    assert not list(tmp_path.glob("out/*/changes/*"))


def test_stored_panel_matches_full_rebuild(spark, awkward_dir, tmp_path):
    changes_df = panels.update_dense_panel(spark, awkward_dir, tmp_path)
    assert {row.merge_action for row in changes_df.collect()} == {
        "inserted",
        "relabelled",
    }
    panel_ctes = sql.build_dense_panel_ctes("SELECT 0 AS version, * FROM transactions")
    rebuilt = run_sql(
        f"WITH {sql.BATCHES}, {panel_ctes} FROM dense", awkward_dir
    ).select([*PANEL_KEY, "target"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/dense_panel/data").select(*PANEL_KEY, "target"),
        rebuilt,
    )


def test_merge_recovers_from_failure_at_each_step(spark, example_dir, tmp_path):
    def fail_on_journal_write(journal_name):
        return stopped_at(
            Journal,
            "add",
            lambda self, name, *_: self.folder.endswith(journal_name)
            and "version" in name,
        )

    for failure in (
        fail_on_journal_write("staged"),
        stopped_at(tables, "replace_partitions"),
        fail_on_journal_write("applied"),
    ):
        with failure:
            panels.merge_weekly_purchases(spark, example_dir, tmp_path)
    # A failure during the copy can leave a partition without its data files.
    for part_file in (tmp_path / "weekly_totals/data/week_start=2024-12-30").glob(
        "part-*"
    ):
        part_file.unlink()
    merged_df = panels.merge_weekly_purchases(spark, example_dir, tmp_path)
    assert_same_rows(merged_df, run_sql(panels_sql.MERGED_WEEKLY_SALES, example_dir))


def test_initial_panel_load_writes_few_files_without_shuffle(
    spark, habit_dir, tmp_path, monkeypatch
):
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.setdefault(
            path, writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    changes_df = panels.update_dense_panel(spark, habit_dir, tmp_path)
    assert_same_rows(changes_df, run_sql(panels_sql.DENSE_PANEL_CHANGES, habit_dir))
    assert (
        "Exchange" not in plans[f"{tmp_path}/dense_panel/data"].partition("Generate")[0]
    )
    data_files = list(tmp_path.glob("dense_panel/data/first_load=-1/*/*.parquet"))
    assert (
        0
        < len(data_files)
        < len({path.parent for path in data_files})
        + spark.sparkContext.defaultParallelism
    )
