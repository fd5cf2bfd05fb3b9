"""Streams over tables that are folders of files, as Spark writes them."""

from __future__ import annotations

import pytest

from candlewick.plans import history
from candlewick.sources.tables import read_table


@pytest.fixture()
def folder_dir(spark, small_dir, scratch) -> str:
    for name in ("tick_records", "feed_messages", "symbols", "candle_history"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [history.newest_candles])
def test_a_folder_of_files_gives_the_rows_of_one_file(spark, small_dir, folder_dir, job):
    rows = _rows(job(spark, folder_dir))
    assert rows and rows == _rows(job(spark, small_dir))
