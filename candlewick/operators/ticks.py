"""From landed topic records to good ticks: parse, clean, dedup, enrich, gate.

Each step is a narrow transformation except ``dedup_ticks``, which shuffles on
the tick key. The key (product, event time, price) is fine-grained, so even a
product holding a third of the ticks spreads over many tasks; and the
``row_number() == 1`` filter is planned as a window group limit, which keeps
one row per key inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from candlewick import config, schemas
from candlewick.config import QualityTier
from candlewick.functions import columns as C
from candlewick.operators.records import is_string, with_json_object

# Reasons a record is rejected, in the order they are tested.
REJECT_REASONS: tuple[str, ...] = (
    "unparsable",
    "missing_product",
    "missing_price",
    "missing_bid",
    "missing_ask",
    "missing_event_time",
    "bad_price",
    "bad_bid",
    "bad_ask",
    "bad_volume",
    "crossed_quote",
)


# A number as JSON writes it, and nothing else.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def decode_text(value: str | Column = "value") -> Column:
    """Record bytes as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _tick_fields() -> list[Column]:
    """The nine tick fields of ``_tick``, the object read from ``_text``.

    A wrong JSON type gives null in that field only: a quoted number, and also a quoted
    ``"NaN"`` or ``"Infinity"``, which Spark's JSON reader would otherwise turn into a number.
    """
    fields = [F.when(is_string("_text", "product_id"), F.col("_tick.product_id")).alias("product_id")]
    for name in schemas.PRICE_FIELDS:
        v = F.col(f"_tick.{name}")
        special = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        fields.append(F.when(~special | ~is_string("_text", name), v).alias(name))
    return [*fields, C.iso_instant("_tick.event_time").alias("event_time")]


def with_tick_fields(df: DataFrame, text: Column, keep: list[str | Column]) -> DataFrame:
    """``keep`` plus the nine tick fields of the JSON object in ``text``; other text gives nulls.

    The fields too come from a one-row ``inline``: a later filter would otherwise work out
    each field again, in code too long for the JVM to compile.
    """
    rows = df.select(*keep, text.alias("_text"))
    read = with_json_object(rows, "_text", schemas.WIRE_TICK_SCHEMA, "_tick")
    return read.select(*rows.drop("_text").columns, F.inline(F.array(F.struct(*_tick_fields()))))


def parse_tick_records(records: DataFrame) -> DataFrame:
    """One typed tick per landed record, keeping its position and arrival time.

    ``ingestion_time`` is the broker's append time, so replays score the same.
    """
    parsed = with_tick_fields(
        records,
        decode_text("value"),
        ["partition", "offset", F.col("broker_time").alias("ingestion_time")],
    )
    return parsed.select(*schemas.TICK_COLUMNS)


def is_clean() -> Column:
    """Required fields present, positive prices and quotes, volume >= 0, bid <= ask."""
    required = [F.col(c).isNotNull() for c in ("product_id", "price", "bid", "ask", "event_time")]
    ranges = [
        F.col("price") > 0,
        F.col("bid") > 0,
        F.col("ask") > 0,
        F.col("volume_24h") >= 0,
        F.col("bid") <= F.col("ask"),
    ]
    cond = required[0]
    for c in required[1:] + ranges:
        cond = cond & c
    return cond


def clean_ticks(parsed: DataFrame) -> DataFrame:
    """Keep valid ticks and normalise their product id; nothing is deduplicated."""
    return parsed.filter(is_clean()).withColumn(
        "product_id", C.normalize_symbol("product_id")
    )


def reject_reason() -> Column:
    """First failing test of a parsed record, or null when it is clean.

    Expects ``is_object``, whether the record is a JSON object, next to the parsed fields.
    """
    checks = [
        (~F.col("is_object"), "unparsable"),
        (F.col("product_id").isNull(), "missing_product"),
        (F.col("price").isNull(), "missing_price"),
        (F.col("bid").isNull(), "missing_bid"),
        (F.col("ask").isNull(), "missing_ask"),
        (F.col("event_time").isNull(), "missing_event_time"),
        (~(F.col("price") > 0), "bad_price"),
        (~(F.col("bid") > 0), "bad_bid"),
        (~(F.col("ask") > 0), "bad_ask"),
        (F.col("volume_24h").isNull() | ~(F.col("volume_24h") >= 0), "bad_volume"),
        (F.col("bid") > F.col("ask"), "crossed_quote"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def dedup_ticks(
    cleaned: DataFrame,
    keys: Sequence[str] = config.DEDUP_KEYS,
    order: Sequence[str] = config.ARRIVAL_ORDER,
) -> DataFrame:
    """One tick per key: the first arrival by ``order``; its other columns are kept."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        cleaned.withColumn("_arrival", F.row_number().over(w))
        .filter(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def enrich_ticks(
    ticks: DataFrame,
    tiers: Sequence[QualityTier] = config.DEFAULT_TIERS,
    fallback: int = config.FALLBACK_SCORE,
    flag_threshold: float = config.FLAG_SPREAD_PCT,
    clock: str | Column = "ingestion_time",
) -> DataFrame:
    """Add spread, spread %, mid price, latency, quality score and the wide-spread flag.

    ``clock`` is the arrival time latency is measured against: the recorded
    broker time for replays, ``current_timestamp()`` for a live stream.
    """
    clock_col = F.col(clock) if isinstance(clock, str) else clock
    return (
        ticks.withColumns(
            {
                "spread": C.spread(),
                "spread_pct": C.spread_pct(),
                "mid_price": C.mid_price(),
                "latency_seconds": C.latency_seconds(clock_col, "event_time"),
            }
        )
        .withColumn(
            "quality_score",
            C.quality_score("latency_seconds", "spread_pct", tiers, fallback),
        )
        .withColumn("is_suspicious_spread", C.flag_wide_spread("spread_pct", flag_threshold))
    )


def passes_gate(min_score: int = config.MIN_SCORE) -> Column:
    """Score at least ``min_score`` and not flagged."""
    return (F.col("quality_score") >= F.lit(int(min_score))) & ~F.col("is_suspicious_spread")


def gate_ticks(enriched: DataFrame, min_score: int = config.MIN_SCORE) -> DataFrame:
    """The good ticks candles are built from."""
    return enriched.filter(passes_gate(min_score))


def good_ticks(
    records: DataFrame,
    tiers: Sequence[QualityTier] = config.DEFAULT_TIERS,
    fallback: int = config.FALLBACK_SCORE,
    min_score: int = config.MIN_SCORE,
    flag_threshold: float = config.FLAG_SPREAD_PCT,
) -> DataFrame:
    """Records -> parsed -> cleaned -> deduplicated -> enriched -> gated."""
    deduped = dedup_ticks(clean_ticks(parse_tick_records(records)))
    return gate_ticks(enrich_ticks(deduped, tiers, fallback, flag_threshold), min_score)


def examined_records(records: DataFrame) -> DataFrame:
    """Every record's position, arrival time and nine tick fields; those that cleaning drops also have their first failing reason and raw text.

    Invalid UTF-8 bytes in the raw text are replaced.
    """
    rows = records.select("partition", "offset", "broker_time", decode_text("value").alias("_text"))
    read = with_json_object(rows, "_text", schemas.WIRE_TICK_SCHEMA, "_tick")
    fields = read.select("partition", "offset", "broker_time", "_text", F.inline(F.array(F.struct(F.col("_tick").isNotNull().alias("is_object"), *_tick_fields()))))
    reasoned = fields.withColumn("reason", reject_reason())
    return reasoned.withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.make_valid_utf8("_text"))).drop("_text", "is_object")


def quarantine(records: DataFrame) -> DataFrame:
    """Every record that cleaning drops, with its first failing reason and raw text."""
    rejects = examined_records(records).filter(F.col("reason").isNotNull())
    return rejects.select("partition", "offset", "broker_time", "raw_value", "reason", "product_id")


def repaired_ticks(rejects: DataFrame) -> DataFrame:
    """The rejected records that are clean once numbers sent as text are read as numbers, in the columns of ``clean_ticks``.

    ``rejects`` has partition, offset, broker_time and raw_value, as in ``quarantine``. Only text that is
    a JSON number as a whole is repaired: ``"1.5"``, but not ``" 1.5"``, ``"+1"`` or ``"NaN"``.
    """
    as_text = StructType([StructField(name, StringType()) for name in schemas.PRICE_FIELDS])
    parsed = with_tick_fields(rejects, F.col("raw_value"), ["partition", "offset", F.col("broker_time").alias("ingestion_time"), "raw_value"])
    texts = with_json_object(parsed, "raw_value", as_text, "_texts")
    number = lambda name: F.when(F.col(f"_texts.{name}").rlike(JSON_NUMBER), F.col(f"_texts.{name}").try_cast("double"))
    repaired = texts.withColumns({name: F.coalesce(name, number(name)) for name in schemas.PRICE_FIELDS})
    return clean_ticks(repaired.select(*schemas.TICK_COLUMNS))
