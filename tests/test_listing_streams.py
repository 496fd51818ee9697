"""A listing stream that is closed and started again loses no batch."""

from pricelake import schemas
from pricelake.plans import loading
from pricelake.sources import tables
from pricelake.streaming import listings


def test_batches_after_a_close_are_loaded(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    store = loading.reset_tables(spark, str(tmp_path / "store"))
    store.append("coins", spark.createDataFrame([("a", "A", "AA", None)], schemas.COINS))
    for batch in (1, 2, 3):
        record = [(batch, f"coin-{batch}", f"Coin {batch}", f"C{batch}", None)]
        spark.createDataFrame(record, schemas.COIN_LISTINGS).write.mode("append").parquet(landing)
        listings.start_coin_listings(spark, landing, state, store.root).awaitTermination()
        listings.close_coin_listings(spark, state, store.root)
    rows = tables.coins(spark, store.root).collect()
    assert sorted(r.coin_id for r in rows) == ["a", "coin-1", "coin-2", "coin-3"]
