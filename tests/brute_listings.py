"""Plain-Python, batch-at-a-time statements of the record-batch rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

COIN_LIMITS = {"coin_id": 50, "name": 100, "symbol": 10, "category": 50}
EVENT_LIMITS = {"event_name": 200, "event_type": 50}


def coin_checks(records: list[dict], stored_ids: set[str]):
    """(report rows, accepted batch ids, final asset rows) processing batches in order."""
    state = set(stored_ids)
    report, accepted, added = [], [], []
    for b in sorted({r["batch_id"] for r in records}):
        recs = [r for r in records if r["batch_id"] == b]
        rows = Counter()
        for r in recs:
            for c in ("coin_id", "name", "symbol"):
                if r[c] is None:
                    rows[(b, "not_null", c, r["coin_id"])] += 1
            for c, lim in COIN_LIMITS.items():
                if r[c] is not None and len(r[c]) > lim:
                    rows[(b, "length", c, r["coin_id"])] += 1
        ids = Counter(r["coin_id"] for r in recs if r["coin_id"] is not None)
        for cid, n in ids.items():
            if n > 1:
                rows[(b, "duplicate", "coin_id", cid)] = n
            if cid in state:
                rows[(b, "primary_key", "coin_id", cid)] = n
        report += [(*k, v) for k, v in rows.items()]
        if not rows:
            accepted.append(b)
            state |= set(ids)
            added += [(r["coin_id"], r["name"], r["symbol"], r["category"]) for r in recs]
    return report, accepted, added


def parse_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2})?", s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def event_checks(records: list[dict]):
    report = Counter()
    for r in records:
        b = r["batch_id"]
        if parse_date(r["event_date"]) is None:
            report[(b, "not_null", "event_date")] += 1
        if r["event_name"] is None:
            report[(b, "not_null", "event_name")] += 1
        for c, lim in EVENT_LIMITS.items():
            if r[c] is not None and len(r[c]) > lim:
                report[(b, "length", c)] += 1
    bad = {k[0] for k in report}
    added = [(parse_date(r["event_date"]), r["event_name"], r["event_type"]) for r in records if r["batch_id"] not in bad]
    return [(*k, v) for k, v in report.items()], added
