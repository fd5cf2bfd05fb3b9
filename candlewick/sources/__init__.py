"""Readers and writers: landed tables, topic records, feed lines, candle sinks."""
