"""Dense ids follow the order of the rows, however they are spread."""

import datetime as dt

from pricelake.operators.ids import number_rows


def test_ids_follow_the_order(spark):
    start = dt.date(2019, 12, 25)
    # One asset holds most rows and spans several years; two others are small.
    rows = [("hot", start + dt.timedelta(days=i)) for i in range(900)]
    rows += [("cold", dt.date(2021, 1, 1)), ("cold", dt.date(2020, 6, 1)), ("alone", dt.date(2023, 3, 3))]
    df = spark.createDataFrame(rows, "coin_id string, price_date date")
    numbered = number_rows(df.repartition(5), ["coin_id", "price_date"], 41, "id")
    assert numbered.columns == ["coin_id", "price_date", "id"]
    by_key = {(r[0], r[1]): r[2] for r in numbered.collect()}
    assert [by_key[k] for k in sorted(rows)] == list(range(42, 42 + len(rows)))


def test_equal_rows_and_no_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "name string")
    assert sorted(number_rows(df, ["name"], 0, "id").collect(), key=lambda r: r.id) == [(None, 1), ("a", 2), ("a", 3), ("b", 4)]
    assert number_rows(df.limit(0), ["name"], 0, "id").collect() == []
