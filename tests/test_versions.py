"""Tests that partition sizes stay bounded when fitting one pair-rate model per batch."""

from basketcast.models import pair_rate
from basketcast.operators.calendars import HISTORY_BATCH_NO, VersionedCalendar
from basketcast.sources.inputs import DataFolder
from tests.comparison import collect_sorted_tuples


def test_partition_sizing_accounts_for_all_model_versions(
    spark, habit_dir, monkeypatch
):
    calendar = VersionedCalendar.of(DataFolder(spark, habit_dir).transactions)
    versions = [HISTORY_BATCH_NO, *range(1, 12)]
    expected = collect_sorted_tuples(pair_rate.fit_versions(calendar, versions))
    monkeypatch.setattr(pair_rate, "VERSION_ROWS_PER_TASK", 200)
    rates_df = pair_rate.fit_versions(calendar, versions)
    assert rates_df.rdd.glom().map(len).max() <= 200 < len(expected) / 4
    assert collect_sorted_tuples(rates_df) == expected
