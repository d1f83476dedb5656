"""Tests for the CLI and for resolving the shared output and checkpoint directories."""

from unittest import mock

import pytest

from basketcast import cli
from basketcast.runtime import resolve_output_dir, get_checkpoint_dir
from tests.test_sql_agreement import JOB_TO_SQL


def test_every_job_is_a_documented_command():
    assert set(JOB_TO_SQL) <= set(cli.get_all_jobs().values())
    help_text = cli.build_parser("basketcast", "", cli.get_all_jobs()).format_help()
    assert all(name in help_text for name in cli.get_all_jobs())


def test_cli_passes_typed_options_to_job(spark, example_dir, tmp_path, capsys):
    options = [
        "--keep-zero",
        "--out-dir",
        str(tmp_path),
        "--save",
        f"{tmp_path}/result",
    ]
    cli.main(["clean_purchases", example_dir, *options])
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{tmp_path}/sales").count()
        == 5
    )
    cli.main(["detect_drift", example_dir, "--threshold", "0.6"])
    assert capsys.readouterr().out.count("false") == 2


def test_cli_exits_with_name_of_missing_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="purchases is missing"):
        cli.main(["daily_refresh", str(tmp_path)])


def make_session(master, checkpoint_dir):
    spark = mock.Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = master
    return spark


def test_output_dir_defaults_to_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert resolve_output_dir(spark).startswith("hdfs:///shared/basketcast/")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session(master, None))
