"""Plan properties: built-in expressions on the tick path, pushdown, partial aggregation."""

from __future__ import annotations

from datetime import datetime, timezone
from candlewick.operators import ticks as T
from candlewick.sources.tables import tick_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_does_not_work_out_the_fields_again(spark, small_dir):
    plan = _plan(T.clean_ticks(T.parse_tick_records(tick_records(spark, small_dir))))
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_dedup_limits_before_the_shuffle(spark, small_dir):
    df = T.dedup_ticks(T.clean_ticks(T.parse_tick_records(tick_records(spark, small_dir))))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
