"""The live candle job as a program, to be started with spark-submit:

    spark-submit --packages <Spark's Kafka connector> candlewick/streaming/live.py \\
        --root hdfs:///shared/candles --source kafka \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=ticks --option startingOffsets=latest

It runs one query per timeframe until any of them ends, and then ends too, with an error if
the query failed. Started again with the same root, it resumes where it stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from candlewick.sources.sinks import Storage
from candlewick.streaming import jobs


def arguments(args: Sequence[str] | None = None) -> argparse.Namespace:
    pair = lambda text: tuple(text.split("=", 1))
    parser = argparse.ArgumentParser(description="Turn a topic of ticks into live 1, 5 and 15 minute candles.")
    parser.add_argument("--root", required=True, help="folder of the checkpoints and tables, shared by all executors")
    parser.add_argument("--source", default="kafka", help="format of the source: kafka, or that of landed record files")
    parser.add_argument("--path", help="folder of landed record files")
    parser.add_argument("--option", type=pair, action="append", default=[], metavar="NAME=VALUE", help="option of the source")
    for table in ("serving", "history"):
        parser.add_argument(f"--{table}-format", default="parquet", help=f"format of the {table} table")
        parser.add_argument(f"--{table}-option", type=pair, action="append", default=[], metavar="NAME=VALUE", help=f"option of the {table} table")
    parser.add_argument("--recorded-clock", action="store_true", help="measure latency against the broker's time instead of the processing time")
    parser.add_argument("--once", action="store_true", help="read what is there and end, instead of waiting for more")
    return parser.parse_args(args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    queries = jobs.start_candle_streams(
        spark,
        lambda: jobs.record_stream(spark, args.path, args.source, dict(args.option)),
        args.root,
        available_now=args.once,
        processing_clock=not args.recorded_clock,
        serving=Storage(args.serving_format, dict(args.serving_option)),
        history=Storage(args.history_format, dict(args.history_option)),
    )
    (jobs.run_to_the_end if args.once else jobs.run_until_any_ends)(queries)


if __name__ == "__main__":
    run(SparkSession.builder.appName("live-candles").getOrCreate(), arguments())
