"""Ingestion steps against a naive Python statement of them, plus a hand fixture."""

import datetime as dt
import statistics
from collections import Counter
from decimal import Decimal

import pytest

import brute_ingest as bi
import compare
from pricelake import schemas
from pricelake.operators import ingest
from pricelake.plans import ingestion
from pricelake.sources import responses


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, bi.load(root, "ohlc_responses"), bi.load(root, "market_responses")


def _same(df, expected):
    assert compare.diff([tuple(r) for r in df.collect()], expected) == []


def test_decode_ohlc(spark, landed):
    root, ohlc, _ = landed
    _same(ingestion.decode_ohlc_responses(spark, root), bi.decode_ohlc(ohlc))


def test_decode_market(spark, landed):
    root, _, market = landed
    _same(ingestion.decode_market_responses(spark, root), bi.decode_market(market))


def test_failed_polls(spark, landed):
    root, ohlc, market = landed
    _same(ingestion.failed_polls(spark, root), bi.failed(ohlc, market))


def test_merge(spark, landed):
    root, ohlc, market = landed
    _same(ingestion.merge_price_feeds(spark, root), bi.merge(ohlc, market))


def test_dedupe_and_conform(spark, landed):
    root, ohlc, market = landed
    deduped = bi.dedupe(bi.merge(ohlc, market))
    _same(ingestion.dedupe_daily_prices(spark, root), deduped)
    _same(ingestion.conform_price_types(spark, root), bi.conform(deduped))


def test_dedupe_is_idempotent_and_order_free(spark, sf001):
    merged = ingestion.merge_price_feeds(spark, sf001)
    key = ["coin_id", "price_date"]
    once = ingest.dedupe_daily_prices(merged)
    shuffled = ingest.dedupe_daily_prices(merged.repartition(5).sortWithinPartitions("poll_id"))
    assert once.orderBy(key).collect() == shuffled.orderBy(key).collect()
    # Feed the survivors back in as single-candle polls: nothing changes.
    fetched = merged.select("poll_id", "fetched_at").distinct()
    again = ingest.dedupe_daily_prices(
        once.join(fetched, "poll_id").selectExpr("*", "0 AS candle_pos", "0 AS market_pos", "0 AS cap_pos")
    )
    assert once.orderBy(key).collect() == again.select(*once.columns).orderBy(key).collect()


BTC_CANDLES = (
    "[[1704067200000, 100, 105, 99, 104], [1704081600000, 104, 110, 103, 109],"
    " [1704153600000, 109, 112, 108, 111], [1704240000000, 111, 115, 110, 114]]"
)
BTC_MARKET = (
    '{"total_volumes": [[1704067200000, 1000.005], [1704153600000, 2000], [1704196800000, 2500],'
    " [1704240000000, 3000], [1704326400000, 4000]],"
    ' "market_caps": [[1704067200000, 50000], [1704153600000, 51000], [1704196800000, 51500],'
    " [1704240000001, 52000], [1704326400000, 53000]]}"
)


def test_payload_fixture(spark):
    t = dt.datetime(2024, 1, 5, 12, 0, 0)
    ohlc = spark.createDataFrame(
        [(1, "bitcoin", 7, t, 200, BTC_CANDLES), (2, "ethereum", 7, t, 200, BTC_CANDLES), (2, "ethereum", 7, t, 200, BTC_CANDLES)],
        schemas.RESPONSES,
    )
    market = spark.createDataFrame(
        [(1, "bitcoin", 7, t, 200, BTC_MARKET), (2, "ethereum", 7, t, 429, '{"status": "rate limited"}')],
        schemas.RESPONSES,
    )
    assert responses.decode_ohlc_responses(ohlc).where("coin_id = 'bitcoin'").count() == 4
    assert responses.decode_market_responses(market).count() == 4
    merged = ingest.merge_price_feeds(ohlc, market)
    assert merged.count() == 5
    assert [tuple(r) for r in ingest.failed_polls(ohlc, market).select("poll_id", "reason").collect()] == [
        (2, "market_status")
    ]
    out = ingest.conform_price_types(ingest.dedupe_daily_prices(merged)).orderBy("price_date").collect()
    assert [(r.price_date, r.open_price, r.close_price, r.volume, r.market_cap) for r in out] == [
        (dt.date(2024, 1, 1), Decimal("100"), Decimal("104"), Decimal("1000.01"), Decimal("50000")),
        (dt.date(2024, 1, 2), Decimal("109"), Decimal("111"), Decimal("2000"), Decimal("51000")),
        (dt.date(2024, 1, 3), Decimal("111"), Decimal("114"), None, None),
    ]
    assert not any(r.overflow for r in out)


def test_conform_overflow_and_rounding(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1), 1, 104.123456785, 1e10, 1.0, 1.0, 9.99e21, float("nan"))],
        "coin_id string, price_date date, poll_id long, open_price double, high_price double, low_price double,"
        " close_price double, volume double, market_cap double",
    )
    r = ingest.conform_price_types(df).collect()[0]
    assert r.open_price == Decimal("104.12345679")
    assert r.high_price is None and r.overflow
    assert r.volume == Decimal("9.99e21") and r.market_cap is None


CANDLES = "[[86400000, 1, 2, 3, 4]]"
POINTS = '{"total_volumes": [[86400000, 5]], "market_caps": [[86400000, 6]]}'


def _landed(spark, bodies):
    """Each body, made up for the test, landed twice as a poll of its own."""
    rows = [(i, "a", 1, dt.datetime(2026, 6, 1), 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows * 2, schemas.RESPONSES)


def test_a_candle_body_is_one_json_value_of_numbers(spark):
    bodies = [CANDLES, f" {CANDLES}\n", "[[86400000, null, 2, 3, 4]]"]
    unusable = [
        f"{CANDLES} more", f"{CANDLES}{CANDLES}", f"{CANDLES},{CANDLES}", CANDLES[:-1], "", "null", None,
        '[[86400000, "NaN", 2, 3, 4]]', "[[86400000, NaN, 2, 3, 4]]", "[null]", '{"a": 1}',
    ]
    found = responses.decode_ohlc_responses(_landed(spark, bodies + unusable)).collect()
    assert sorted(r.poll_id for r in found) == [0, 1, 2]


def test_a_market_body_is_one_json_object(spark):
    unusable = [f"{POINTS} more", f"{POINTS},{POINTS}", f"[{POINTS}]", POINTS[:-1], "null", None, POINTS.replace("5", '"NaN"')]
    found = responses.decode_market_responses(_landed(spark, [POINTS, *unusable])).collect()
    assert [(r.poll_id, r.volume, r.market_cap) for r in found] == [(0, 5.0, 6.0)]


def test_price_revisions_replay_every_moment(spark, landed):
    root, ohlc, market = landed
    told = {}
    for row in bi.merge(ohlc, market):
        told.setdefault((row[1], row[3]), []).append(row)
    expected = []
    for key, rows in told.items():
        moments = sorted({row[2] for row in rows})
        values = [bi.dedupe([row for row in rows if row[2] <= moment])[0][3:] for moment in moments]
        kept = [i for i, value in enumerate(values) if i == 0 or value != values[i - 1]]
        ends = [moments[i] for i in kept[1:]] + [None]
        # The plain rows have open, high, low and close in this order, too.
        expected += [(*key, moments[i], end, *values[i]) for i, end in zip(kept, ends)]
    found = ingestion.price_revisions(spark, root)
    _same(found, expected)
    current = found.filter("valid_to is null").drop("valid_from", "valid_to")
    _same(current, [tuple(r) for r in ingestion.dedupe_daily_prices(spark, root).drop("poll_id").collect()])


def test_failed_poll_summary(spark, landed):
    root, ohlc, market = landed
    counts = Counter((fetched.date(), reason) for _, _, fetched, reason in bi.failed(ohlc, market))
    _same(ingestion.failed_poll_summary(spark, root), [(*key, n) for key, n in counts.items()])


def test_feed_agreement(spark, landed):
    root, ohlc, market = landed
    closes = {}
    for poll in {r["poll_id"]: r for r in ohlc}.values():
        for candle in bi.candles_of(poll) or []:
            if candle and candle[0] is not None and len(candle) > 4 and candle[4] is not None:
                day = bi.EPOCH + dt.timedelta(days=candle[0] // 86_400_000)
                closes.setdefault((poll["coin_id"], day), []).append(float(candle[4]))
    expected = []
    for row in ingestion.dedupe_daily_prices(spark, root).collect():
        found = closes.get((row.coin_id, row.price_date), [])
        median = statistics.median(found) if found else None
        off = (row.close_price - median) / median * 100 if median and row.close_price is not None else None
        expected.append((row.coin_id, row.price_date, row.poll_id, row.close_price, len(found), median, off))
    _same(ingestion.feed_agreement(spark, root), expected)
