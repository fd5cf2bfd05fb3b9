"""candlewick: market-tick analytics on Spark.

Raw exchange feed messages and landed topic records go in; validated,
deduplicated and quality-scored ticks, event-time candles at several
timeframes, serving and history tables, and chart and monitoring reports
come out. Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so the same logic runs on batch tables and on
Structured Streaming.
"""

__version__ = "0.1.0"
