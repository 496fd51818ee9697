"""Record-batch checks and loads against a batch-at-a-time Python statement."""

import datetime as dt

import pytest

import brute_ingest
import brute_listings as bl
import compare
from pricelake import schemas
from pricelake.operators import listings
from pricelake.plans import ingestion
from pricelake.plans import loading as load_jobs
from pricelake.sources import tables
from pricelake.sources.store import Store


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_check_and_load_coin_listings(spark, root):
    recs = brute_ingest.load(root, "coin_listings")
    stored = brute_ingest.load(root, "coins")
    report, accepted, added = bl.coin_checks(recs, {c["coin_id"] for c in stored})
    got = ingestion.check_coin_listings(spark, root)
    assert compare.diff([tuple(r) for r in got.collect()], report) == []
    table = listings.load_coin_listings(tables.coin_listings(spark, root), tables.coins(spark, root))
    expected = [(c["coin_id"], c["name"], c["symbol"], c["category"]) for c in stored] + added
    assert compare.diff([tuple(r) for r in table.collect()], expected) == []


def test_check_and_load_event_listings(spark, root):
    recs = brute_ingest.load(root, "event_listings")
    report, added = bl.event_checks(recs)
    assert compare.diff([tuple(r) for r in ingestion.check_event_listings(spark, root).collect()], report) == []
    events = tables.market_events(spark, root)
    out = listings.load_event_listings(tables.event_listings(spark, root), events)
    top = events.agg({"event_id": "max"}).first()[0]
    new = out.where(f"event_id > {top}")
    assert compare.diff([tuple(r) for r in new.select("event_date", "event_name", "event_type").collect()], added) == []
    ids = [r[0] for r in new.select("event_id").collect()]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(added)))


CHAIN = [
    # batch 1 adds x; batch 2 repeats x (rejected) and has y; batch 3 repeats
    # x again (rejected: x came from batch 1); batch 4 has y, which only the
    # rejected batch 2 held, so it is accepted; batch 5 repeats y (rejected).
    (1, "x", "X", "X", None),
    (2, "x", "X2", "X2", None),
    (2, "y", "Y", "Y", None),
    (3, "x", "X3", "X3", None),
    (4, "y", "Y4", "Y4", None),
    (5, "y", "Y5", "Y5", None),
    (5, "z", "Z", "Z", None),
    (6, "w", None, "W", None),
    (7, "w", "W", "W", "DeFi"),
    (7, "w", "W", "W", "DeFi"),
    (8, "stored", "S", "S", None),
    (9, "v", "V", "VVVVVVVVVVV", None),
    (10, None, "N", "N", None),
]


def test_acceptance_chain(spark):
    recs = spark.createDataFrame(CHAIN, schemas.COIN_LISTINGS).repartition(4)
    coins = spark.createDataFrame([("stored", "Stored", "STO", None)], schemas.COINS)
    dicts = [dict(zip(schemas.COIN_LISTINGS.fieldNames(), r)) for r in CHAIN]
    report, accepted, added = bl.coin_checks(dicts, {"stored"})
    assert accepted == [1, 4]
    got_report, got_accepted = listings.coin_batch_decisions(recs, coins)
    assert sorted(r[0] for r in got_accepted.collect()) == accepted
    assert compare.diff([tuple(r) for r in got_report.collect()], report) == []


def test_load_jobs_write_only_accepted_batches(spark, sf001, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for name in schemas.STORED:
        tables.read_table(spark, sf001, name).write.parquet(store.path(name))
    before = store.read("coins").count()
    rep = load_jobs.load_coin_listings(spark, sf001, store.root)
    assert store.read("coins").count() == before + rep.rows_written
    assert set(rep.per_batch) == {1}
    # A second run adds nothing: every id of batch 1 is now stored.
    again = load_jobs.load_coin_listings(spark, sf001, store.root)
    assert again.rows_written == 0 and store.read("coins").count() == before + rep.rows_written
    ev = load_jobs.load_event_listings(spark, sf001, store.root)
    events = store.read("market_events")
    assert events.count() == tables.market_events(spark, sf001).count() + ev.rows_written
    assert events.select("event_id").distinct().count() == events.count()
