"""Price batch checks, ids, upserts and replays against plain Python."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

import brute_ingest as bi
import compare
from pricelake import schemas
from pricelake.operators.listings import load_coin_listings as load_coins
from pricelake.plans import analytics, ingestion
from pricelake.plans import loading as jobs
from pricelake.sources import tables
from pricelake.sources.store import Store

MEASURES = ("open_price", "close_price", "high_price", "low_price", "volume", "market_cap")


def _batch(ohlc, market):
    return bi.conform(bi.dedupe(bi.merge(ohlc, market)))


def _upsert(state: dict, batch, known: set):
    """state: (coin, date) -> row tuple in DAILY_PRICES order."""
    top = max((r[0] for r in state.values()), default=0)
    new = []
    for coin, day, *vals, overflow in batch:
        if overflow or coin not in known:
            continue
        o, c, h, lo, v, mc = vals
        if (coin, day) in state:
            state[(coin, day)] = (state[(coin, day)][0], coin, day, o, c, h, lo, v, mc)
        else:
            new.append((coin, day, o, c, h, lo, v, mc))
    for i, (coin, day, *m) in enumerate(sorted(new, key=lambda r: (r[0], r[1])), start=1):
        state[(coin, day)] = (top + i, coin, day, *m)
    return state


@pytest.fixture(scope="module")
def landed(data_dir):
    root = f"{data_dir}/sf0.01"
    prices = bi.load(root, "daily_prices")
    state = {(r["coin_id"], r["price_date"]): tuple(r[c] for c in schemas.DAILY_PRICES.fieldNames()) for r in prices}
    known = {c["coin_id"] for c in bi.load(root, "coins")}
    return root, bi.load(root, "ohlc_responses"), bi.load(root, "market_responses"), state, known


def _store(spark, root, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for name in schemas.STORED:
        tables.read_table(spark, root, name).write.parquet(store.path(name))
    return store


def test_check_price_batch(spark, landed):
    root, ohlc, market, state, known = landed
    batch = _batch(ohlc, market)
    expected = []
    unknown = {}
    for coin, day, *_, overflow in batch:
        if coin not in known:
            unknown[coin] = unknown.get(coin, 0) + 1
        if (coin, day) in state:
            expected.append(("unique", coin, day, 1))
        if overflow:
            expected.append(("overflow", coin, day, 1))
    expected += [("foreign_key", c, None, n) for c, n in unknown.items()]
    assert compare.diff([tuple(r) for r in ingestion.check_price_batch(spark, root).collect()], expected) == []


def test_assign_price_ids(spark, landed):
    root, ohlc, market, state, known = landed
    batch = _batch(ohlc, market)
    rows = sorted((c, d) for c, d, *_, o in batch if not o and c in known and (c, d) not in state)
    top = max(r[0] for r in state.values())
    expected = [(top + i, c, d) for i, (c, d) in enumerate(rows, start=1)]
    assert compare.diff([tuple(r) for r in ingestion.assign_price_ids(spark, root).collect()], expected) == []


def test_upsert_job(spark, landed, tmp_path):
    root, ohlc, market, state, known = landed
    expected = _upsert(dict(state), _batch(ohlc, market), known)
    store = _store(spark, root, tmp_path)
    rep = jobs.upsert_daily_prices(spark, root, store.root)
    got = [tuple(r) for r in store.prices().collect()]
    assert compare.diff(got, list(expected.values())) == []
    assert rep.inserted + rep.updated == rep.rows_written > 0
    # Upserting the same feed again changes nothing.
    jobs.upsert_daily_prices(spark, root, store.root)
    assert compare.diff([tuple(r) for r in store.prices().collect()], list(expected.values())) == []


def test_replay_matches_day_by_day(spark, landed, tmp_path):
    root, ohlc, market, state, known = landed
    day_of = {r["poll_id"]: r["fetched_at"].astimezone(dt.timezone.utc).date() for r in ohlc}
    expected = dict(state)
    for day in sorted(set(day_of.values())):
        polls = {p for p, d in day_of.items() if d == day}
        batch = _batch([r for r in ohlc if r["poll_id"] in polls], [r for r in market if r["poll_id"] in polls])
        expected = _upsert(expected, batch, known)
    store = _store(spark, root, tmp_path)
    jobs.replay_price_loads(spark, root, store.root)
    assert compare.diff([tuple(r) for r in store.prices().collect()], list(expected.values())) == []
    # A rerun finds every day committed and writes nothing new.
    n = tables.price_changes(spark, store.root).count()
    jobs.replay_price_loads(spark, root, store.root)
    assert tables.price_changes(spark, store.root).count() == n


def test_upserted_rows_reach_the_analytics_and_a_later_replay(spark, landed, tmp_path):
    root, *_ = landed
    store = _store(spark, root, tmp_path)
    jobs.upsert_daily_prices(spark, root, store.root)
    stored = {r.price_id: (r.coin_id, r.price_date) for r in store.prices().collect()}
    assert sum(r[1] for r in analytics.data_coverage(spark, store.root).collect()) == len(stored)
    jobs.replay_price_loads(spark, root, store.root)
    rows = store.prices().collect()
    ids = {r.price_id: (r.coin_id, r.price_date) for r in rows}
    assert len(ids) == len(rows)
    assert {key: ids[key] for key in stored} == stored


def test_initial_load_fills_all_tables(spark, landed, tmp_path):
    root, *_ = landed
    jobs.initial_load(spark, root, str(tmp_path / "new"))
    store = Store(spark, str(tmp_path / "new"))
    coins = {r.coin_id for r in store.read("coins").collect()}
    valid = {(r.coin_id, r.price_date) for r in jobs.price_batch(spark, root).filter("not overflow").collect()}
    assert {(r.coin_id, r.price_date) for r in store.prices().collect()} == {v for v in valid if v[0] in coins} != set()
    assert store.read("market_events").count() > 0


def test_load_price_batch_rejects_whole_batch(spark, landed, tmp_path):
    root, *_ = landed
    store = _store(spark, root, tmp_path)
    before = store.read("daily_prices").count()
    rep = jobs.load_price_batch(spark, root, store.root)
    assert not rep.accepted and rep.rows_written == 0
    assert store.read("daily_prices").count() == before


CANDLES = "[[1704067200000, 100, 105, 99, 104], [1704153600000, 109, 112, 108, 111]]"
MARKET = '{"total_volumes": [[1704067200000, 10], [1704153600000, 20]], "market_caps": [[1704067200000, 5], [1704153600000, 6]]}'


def test_load_price_batch_appends_clean_batch(spark, tmp_path):
    landed = tmp_path / "landed"
    t = dt.datetime(2024, 1, 2, 12, 0, 0)
    resp = [(1, "bitcoin", 7, t, 200, CANDLES)]
    spark.createDataFrame(resp, schemas.RESPONSES).write.parquet(str(landed / "ohlc_responses.parquet"))
    spark.createDataFrame([(1, "bitcoin", 7, t, 200, MARKET)], schemas.RESPONSES).write.parquet(
        str(landed / "market_responses.parquet")
    )
    store = jobs.reset_tables(spark, str(tmp_path / "store"))
    store.append("coins", spark.createDataFrame([("bitcoin", "Bitcoin", "BTC", "Layer1")], schemas.COINS))
    rep = jobs.load_price_batch(spark, str(landed), store.root)
    assert rep.accepted and rep.rows_written == 2
    rows = store.read("daily_prices").orderBy("price_date").collect()
    assert [(r.price_id, r.price_date, float(r.close_price), float(r.volume)) for r in rows] == [
        (1, dt.date(2024, 1, 1), 104.0, 10.0),
        (2, dt.date(2024, 1, 2), 111.0, 20.0),
    ]
    # A rerun over the same responses is rejected on the unique rule.
    again = jobs.load_price_batch(spark, str(landed), store.root)
    assert not again.accepted
    assert {r.rule for r in again.violations.collect()} == {"unique"}


def test_rebuild_replaces_a_store_with_upserts(spark, landed, tmp_path):
    root, *_ = landed
    store = _store(spark, root, tmp_path)
    jobs.upsert_daily_prices(spark, root, store.root)
    # An earlier job's rows, which no feed has.
    old = [(10**6, "bitcoin", dt.date(1999, 1, 1), *[None] * 6)]
    Store(spark, store.root).append("daily_prices", spark.createDataFrame(old, schemas.DAILY_PRICES))
    expected = None
    for _ in range(2):
        reports = jobs.rebuild_store(spark, root, store.root, seed_root=root)
        rows = sorted(tuple(r) for r in tables.daily_prices(spark, store.root).collect())
        coins = {r.coin_id for r in tables.coins(spark, store.root).collect()}
        batch = [tuple(r) for r in jobs.price_batch(spark, root).collect()]
        good = sorted(r[:-1] for r in batch if r[0] in coins and not r[-1])
        assert rows == [(i, *r) for i, r in enumerate(good, 1)] and rows
        assert reports["daily_prices"].rows_written == len(rows)
        assert reports["daily_prices"].violations.count() == len(batch) - len(rows)
        assert expected in (None, rows)
        expected = rows
    loaded = load_coins(tables.coin_listings(spark, root), tables.coins(spark, root))
    assert coins == {r.coin_id for r in loaded.collect()}
    assert sum(r[1] for r in analytics.data_coverage(spark, store.root).collect()) == len(rows)


def test_a_stopped_rebuild_leaves_the_store_as_it_was(spark, landed, tmp_path):
    root, *_ = landed
    store = _store(spark, root, tmp_path)
    before = sorted(map(tuple, tables.daily_prices(spark, store.root).collect()))
    store.new_generation()
    with pytest.raises(AnalysisException):
        jobs.rebuild_store(spark, str(tmp_path / "nowhere"), store.root)
    assert sorted(map(tuple, tables.daily_prices(spark, store.root).collect())) == before != []


def test_onboarded_assets_get_their_landed_history(spark, landed, tmp_path, monkeypatch):
    root, ohlc, market, state, known = landed
    store = _store(spark, root, tmp_path)
    new = {r.coin_id for r in load_coins(tables.coin_listings(spark, root), tables.coins(spark, root)).collect()} - known
    rows = sorted(row for row in _batch(ohlc, market) if row[0] in new and not row[-1] and row[:2] not in state)
    top = max(row[0] for row in state.values())
    expected = [*state.values(), *((top + i, *row[:-1]) for i, row in enumerate(rows, 1))]
    # A run that stops before it adds the assets, and two whole ones.
    with monkeypatch.context() as stopped:
        stopped.setattr(Store, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.onboard_assets(spark, root, store.root)
    for left in (len(new), 0):
        reports = jobs.onboard_assets(spark, root, store.root)
        assert reports["coins"].rows_written == left
        assert compare.diff([tuple(r) for r in store.prices().collect()], expected) == []
        assert {r.coin_id for r in store.read("coins").collect()} == known | new
    assert new and rows
