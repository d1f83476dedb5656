"""Tests for reading data folders and for reading and writing prediction files."""

import pytest

from basketcast.plans import evaluation, ingestion, monitoring
from basketcast.sources import files, schemas
from basketcast.sources.inputs import DataFolder
from basketcast.sources.pair_files import read_pair_files, write_pair_files
from basketcast.sources.schemas import InputError
from tests.comparison import collect_sorted_tuples
from tests.folders import (
    parse_timestamp,
    make_edge_case_tables,
    read_csv_pairs,
    millis,
    make_example_tables,
    write_folder,
    write_rows,
)


def write_example_without_tables(folder, *excluded_tables):
    return write_folder(
        folder,
        {
            name: rows
            for name, rows in make_example_tables().items()
            if name not in excluded_tables
        },
    )


def test_input_error_names_missing_table_or_columns(spark, tmp_path):
    data_dir = write_example_without_tables(tmp_path, "products")
    with pytest.raises(InputError, match="products"):
        ingestion.table_profile(spark, data_dir)
    write_rows(tmp_path / "products.parquet", {"product_id": "bigint"}, [(10,)])
    with pytest.raises(InputError, match="products lacks .*brand.*size"):
        ingestion.table_profile(spark, data_dir)


def test_missing_data_dir_raises_instead_of_returning_no_batches(spark, tmp_path):
    with pytest.raises(InputError):
        evaluation.realised_purchases(spark, f"{tmp_path}/misspelt")


def test_columns_are_resolved_by_name_and_extra_columns_are_preserved(spark, tmp_path):
    data_dir = write_example_without_tables(tmp_path, "customers")
    schema = {"sales.zone": "string"} | {
        name.upper(): dtype for name, dtype in schemas.CUSTOMERS.items()
    }
    write_rows(
        tmp_path / "customers.parquet",
        schema | {"CUSTOMER_ID": "int"},
        [(None, 1, 1, "KIOSK", 1.0, 2.0, 1, 1)],
    )
    assert (
        dict(DataFolder(spark, data_dir).customers.dtypes)
        == {"sales.zone": "string"} | schemas.CUSTOMERS
    )
    assert ("customers", "sales.zone", "categorical", 1, 1) in collect_sorted_tuples(
        ingestion.table_profile(spark, data_dir)
    )


def test_missing_baseline_is_reported_as_drift(spark, tmp_path):
    drift_df = monitoring.detect_drift(
        spark,
        write_example_without_tables(tmp_path, "drift_baseline", "purchase_batches"),
    )
    assert collect_sorted_tuples(drift_df, "scope", "n_rows", "drift") == [
        ("history", 4, True),
        ("latest_batch", 0, True),
    ]


def test_reads_standalone_batch_files_with_mixed_schemas_and_layouts(spark, tmp_path):
    data_dir = write_example_without_tables(tmp_path)
    purchase_ts = parse_timestamp("2025-01-08T01:02:03.004")
    epoch_millis_schema = schemas.PURCHASES | {"purchase_date": "bigint"}
    write_rows(
        tmp_path / "batch_t2.parquet",
        epoch_millis_schema,
        [(2, 10, 1, millis(purchase_ts), 1.0)],
    )
    write_rows(
        tmp_path / "batch_t03.parquet",
        dict(reversed(schemas.PURCHASES.items())),
        [(1.0, purchase_ts, 1, 10, 3)],
    )
    part_file = tmp_path / "batch_t10.parquet" / "part-0.parquet"
    write_rows(
        part_file,
        schemas.PURCHASES | {"purchase_date": "timestamp", "items": "int"},
        [(10, 10, 1, purchase_ts, 1)],
    )
    # Synthetic non-Parquet files whose names don't match the batch file pattern.
    for name in ("batch_tx.parquet", "batch_t11_copy.parquet", "batch_t12.parquet.tmp"):
        (tmp_path / name).write_text("half written")

    appended_df = ingestion.append_batches(spark, data_dir).where("batch_no > 1")
    assert collect_sorted_tuples(appended_df) == [
        (n, n, 10, 1, purchase_ts, 1.0) for n in (2, 3, 10)
    ]
    data = DataFolder(spark, data_dir)
    assert data.batch_numbers == [1, 2, 3, 10]
    assert not [path for path in data.latest_batch.inputFiles() if "batch_t2" in path]


def test_latest_batch_filter_is_pushed_down(spark, example_dir):
    scan = (
        DataFolder(spark, example_dir)
        .latest_batch._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    assert "In(file_name" in scan.metadata().apply("PushedFilters")


def test_parses_standalone_prediction_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    data_dir = write_example_without_tables(tmp_path / "data", "submitted_lines")
    (tmp_path / "data/pares_pred_batch_t1.csv").write_bytes(
        b"customer_id,product_id\r\n1,10\r\n 02 ,20\n1,10,3\n1,10"
    )
    (tmp_path / "data/pares_pred_batch_t1_old.csv").write_text("3,30\n")
    assert collect_sorted_tuples(
        ingestion.read_submitted_pairs(spark, data_dir, tmp_path / "out")
    ) == [(1, 1, 10), (1, 2, 20)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unusable_lines")
    ) == [
        ("pares_pred_batch_t1.csv", "1,10,3", "malformed_line"),
        ("pares_pred_batch_t1.csv", "customer_id,product_id\r", "malformed_line"),
    ]
    assert collect_sorted_tuples(
        evaluation.backtest_batches(spark, data_dir), "f1"
    ) == [(1.0,)]


def test_write_pair_files_overwrites_only_specified_batches(spark, tmp_path):
    def make_pairs_df(*rows):
        return spark.createDataFrame(rows, schemas.to_ddl(schemas.BATCH_PAIRS))

    write_pair_files(
        make_pairs_df((1, 1, 10), (2, 2, 20), (3, 3, 30)), str(tmp_path), [1, 2, 3]
    )
    write_pair_files(make_pairs_df((2, 4, 40)), str(tmp_path), [2, 3])
    assert [
        read_csv_pairs(tmp_path / f"pares_pred_batch_t{n}.csv") for n in (1, 2, 3)
    ] == [[(1, 10)], [(4, 40)], []]
    assert collect_sorted_tuples(read_pair_files(spark, str(tmp_path), [1, 2, 3])) == [
        (1, 1, 10),
        (2, 4, 40),
    ]
    assert collect_sorted_tuples(
        ingestion.read_submitted_pairs(spark, str(tmp_path))
    ) == [(1, 1, 10), (2, 4, 40)]


def test_cleaning_reconciles_row_counts_and_rerun_removes_stale_partitions(
    spark, awkward_dir, example_dir, tmp_path
):
    n_sales = ingestion.clean_purchases(spark, awkward_dir, tmp_path).count()
    assert n_sales + spark.read.parquet(f"{tmp_path}/rejected_lines").count() == len(
        make_edge_case_tables()["purchases"]
    )
    ingestion.clean_purchases(spark, example_dir, tmp_path)
    assert files.list_names(spark, f"{tmp_path}/sales", "week*") == [
        "week_start=2024-12-16",
        "week_start=2024-12-30",
    ]


def test_journal_does_not_overwrite_existing_record(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path))
    journal.add("step", {"text": "Café", "mean": 0.1 + 0.2})
    with pytest.raises(FileExistsError):
        journal.add("step")
    assert (journal.names(), journal.read("step")) == (
        ["step"],
        {"text": "Café", "mean": 0.1 + 0.2},
    )
