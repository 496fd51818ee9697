"""Plain-Python statements of the ingestion steps, for comparison with Spark.

Deliberately naive: whole tables in memory, dictionaries and loops.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

EPOCH = dt.date(1970, 1, 1)


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["poll_id"], r)
    return seen


def _num_or_null(x):
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def _points(v):
    return isinstance(v, list) and all(isinstance(i, list) and all(_num_or_null(x) for x in i) for i in v)


def _parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def candles_of(r):
    if r["status"] != 200:
        return None
    v = _parse(r["body"])
    return v if _points(v) else None


def market_of(r):
    if r["status"] != 200:
        return None
    v = _parse(r["body"])
    if not isinstance(v, dict):
        return None
    vols, caps = v.get("total_volumes"), v.get("market_caps")
    return (vols, caps) if _points(vols) and _points(caps) else None


def _day(ms):
    return EPOCH + dt.timedelta(days=math.floor(float(ms) / 86_400_000))


def _get(item, i):
    return float(item[i]) if len(item) > i and item[i] is not None else None


def decode_ohlc(ohlc):
    out = []
    for pid, r in _distinct(ohlc).items():
        c = candles_of(r)
        for pos, item in enumerate(c or []):
            if _get(item, 0) is None:
                continue
            out.append((pid, r["coin_id"], pos, _day(item[0]), _get(item, 1), _get(item, 2), _get(item, 3), _get(item, 4)))
    return out


def decode_market(market):
    out = []
    for pid, r in _distinct(market).items():
        m = market_of(r)
        if m is None:
            continue
        vols, caps = m
        for pos, v in enumerate(vols):
            for mpos, c in enumerate(caps):
                if _get(v, 0) is not None and _get(c, 0) is not None and float(v[0]) == float(c[0]):
                    out.append((pid, r["coin_id"], pos, mpos, _day(v[0]), _get(v, 1), _get(c, 1)))
    return out


def failed(ohlc, market):
    mk = _distinct(market)
    out = []
    for pid, r in _distinct(ohlc).items():
        m = mk.get(pid)
        if r["status"] is None:
            reason = "ohlc_no_response"
        elif r["status"] != 200:
            reason = "ohlc_status"
        elif candles_of(r) is None:
            reason = "ohlc_body"
        elif m is None:
            reason = "market_missing"
        elif m["status"] is None:
            reason = "market_no_response"
        elif m["status"] != 200:
            reason = "market_status"
        elif market_of(m) is None:
            reason = "market_body"
        else:
            continue
        out.append((pid, r["coin_id"], r["fetched_at"], reason))
    return out


def merge(ohlc, market):
    bad = {f[0] for f in failed(ohlc, market)}
    fetched = {pid: r["fetched_at"] for pid, r in _distinct(ohlc).items()}
    pairs = {}
    for p in decode_market(market):
        pairs.setdefault((p[0], p[4]), []).append(p)
    out = []
    for c in decode_ohlc(ohlc):
        if c[0] in bad:
            continue
        ps = pairs.get((c[0], c[3]), [])
        if not ps:
            out.append((c[0], c[1], fetched[c[0]], c[3], c[2], None, None, *c[4:], None, None))
        for p in ps:
            out.append((c[0], c[1], fetched[c[0]], c[3], c[2], p[2], p[3], *c[4:], p[5], p[6]))
    return out


def dedupe(merged):
    best = {}
    for m in merged:
        key = (m[1], m[3])
        rank = (m[2], m[0], -m[4], -(m[5] if m[5] is not None else 10**9), -(m[6] if m[6] is not None else 10**9))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, m)
    return [(m[1], m[3], m[0], *m[7:]) for _, m in best.values()]


def to_decimal(x, scale, int_digits):
    """(value, overflow) from the shortest decimal text of a double."""
    if x is None or math.isnan(x) or math.isinf(x):
        return None, False
    try:
        d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(d) >= Decimal(10) ** int_digits:
        return None, True
    return d, False


def conform(deduped):
    out = []
    for coin, day, _pid, o, h, lo, c, v, mc in deduped:
        vals = [to_decimal(x, 8, 10) for x in (o, c, h, lo)] + [to_decimal(x, 2, 22) for x in (v, mc)]
        out.append((coin, day, *[a for a, _ in vals], any(b for _, b in vals)))
    return out
