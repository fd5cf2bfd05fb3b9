"""Structured Streaming jobs, and their outcome computed over landed records.

``jobs`` holds the live queries (watermark, streaming dedup, windowed
aggregation in update or append mode, a dual sink per micro-batch).
``replay`` computes, with ordinary batch Spark jobs, what those queries emit
when the landed records arrive in micro-batches cut by broker time: which
ticks each batch drops as late, the candle versions each batch writes, and
the final tables. It is how a day of landed data is audited against the
stream without re-running thousands of micro-batches.
"""
