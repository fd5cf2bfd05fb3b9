"""Plain-Python versions of the tick rules, for comparison with the Spark operators."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})$")
FIELDS = ["price", "bid", "ask", "volume_24h", "open_24h", "high_24h", "low_24h"]


def parse_time(s):
    if not isinstance(s, str):
        return None
    m = ISO.match(s)
    if not m:
        return None
    frac = (m.group(8) or "").ljust(6, "0")
    z = m.group(9)
    sign = 1 if z[0] == "+" else -1
    off = dt.timedelta(0) if z == "Z" else sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    try:
        t = dt.datetime(*(int(m[i]) for i in range(1, 7)), int(frac), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return t - off


def parse(value: bytes | None) -> dict:
    try:
        o = json.loads(value.decode("utf-8")) if value is not None else None
    except ValueError:
        o = None
    if not isinstance(o, dict):
        return {"product_id": None, **{k: None for k in FIELDS}, "event_time": None}
    r = {"product_id": o.get("product_id") if isinstance(o.get("product_id"), str) else None}
    for k in FIELDS:
        x = o.get(k)
        r[k] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
    r["event_time"] = parse_time(o.get("event_time"))
    return r


def _gt0(x):
    return x is not None and (math.isnan(x) or x > 0)


def _ge0(x):
    return x is not None and (math.isnan(x) or x >= 0)


def _le(a, b):
    if math.isnan(b):
        return True
    if math.isnan(a):
        return False
    return a <= b


def _lt(a, b):
    return not math.isnan(a) and a < b


def pipeline(rows: list[dict]) -> dict:
    """rows: records with partition, offset, broker_time, value. Returns each stage."""
    parsed = []
    for rec in rows:
        r = parse(rec["value"])
        r.update(partition=rec["partition"], offset=rec["offset"], ingestion_time=rec["broker_time"])
        parsed.append(r)
    clean = [
        dict(r, product_id=r["product_id"].strip(" ").upper())
        for r in parsed
        if all(r[k] is not None for k in ("product_id", "price", "bid", "ask", "event_time"))
        and _gt0(r["price"]) and _gt0(r["bid"]) and _gt0(r["ask"]) and _ge0(r["volume_24h"])
        and _le(r["bid"], r["ask"])
    ]
    best = {}
    for r in clean:
        key = (r["product_id"], r["event_time"], "nan" if math.isnan(r["price"]) else r["price"])
        order = (r["ingestion_time"], r["partition"], r["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    dedup = [v[1] for v in best.values()]
    good = []
    for r in dedup:
        lat = math.floor(r["ingestion_time"].timestamp()) - math.floor(r["event_time"].timestamp())
        pct = (r["ask"] - r["bid"]) / r["price"] * 100
        score = 100 if lat < 5 and _lt(pct, 1) else 80 if lat < 10 and _lt(pct, 5) else 50 if lat < 30 and _lt(pct, 10) else 0
        if score >= 50 and not (math.isnan(pct) or pct > 10):
            good.append(r)
    return {"parsed": parsed, "clean": clean, "dedup": dedup, "good": good}


def candles(good: list[dict], seconds: int) -> dict:
    out = {}
    for r in good:
        start = int(r["event_time"].timestamp() // seconds * seconds)
        c = out.setdefault((r["product_id"], start), [0, 0.0, math.inf, -math.inf, 0.0])
        c[0] += 1
        c[1] += r["price"]
        c[2] = min(c[2], r["price"])
        c[3] = max(c[3], r["price"])
        c[4] += r["volume_24h"]
    return out
