import random

from pricelake.llm.passage_dedup import WIDTH, dedup_passages


def expected(docs: list[tuple]) -> dict:
    """Looks every window up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - WIDTH + 1):
            window = data[start : start + WIDTH]
            if window in seen:
                gone[start : start + WIDTH] = b"\1" * WIDTH
            seen.add(window)
        kept = bytes(byte for byte, cut in zip(data, gone) if not cut)
        runs = sum(cut and not (i and gone[i - 1]) for i, cut in enumerate(gone))
        out[doc_id] = (kept, len(data), sum(gone), runs)
    return out


def found(spark, docs) -> dict:
    rows = dedup_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    return {r.doc_id: (bytes(r.passages.kept), *r.passages[1:]) for r in rows}


def test_matches_lookup_of_every_window(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeé ") for _ in range(pick.randint(1, 9)))
    passages = [" ".join(word() for _ in range(pick.randint(10, 60))) for _ in range(12)]
    docs = [(i, word().join(pick.choice(passages) + word() for _ in range(pick.randint(0, 5)))) for i in range(60)]
    docs += [(100, passages[0]), (101, passages[0]), (102, passages[1][7:] + passages[2][:90])]
    assert found(spark, docs) == expected(docs)


def test_periodic_short_empty_and_null_texts(spark):
    docs = [
        (1, None), (2, ""), (3, "a" * 99), (4, "a" * 100), (5, "a" * 101), (6, "b" * 5000), (7, "ab" * 90),
        (8, "xyz" * 60 + "q" + "xyz" * 60), (9, "b" * 300 + "c" * 101), (10, "\n" * 250),
    ]
    assert found(spark, docs) == expected(docs)


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_rows_without_an_id_stay_whole(spark):
    text = "one passage that is long enough to count as a repeated one, were it not for the missing ids of its rows"
    rows = dedup_passages(spark.createDataFrame([(None, text), (None, text), (1, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.passages.n_removed) for r in rows) == [(0, 0), (0, 0), (1, 0)]


def test_texts_are_shuffled_once(spark, tmp_path, capsys):
    text = "one passage that is long enough to count as a repeated one, since it has more than a hundred characters"
    spark.createDataFrame([(i, f"{i} {text}") for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = dedup_passages(spark.read.parquet(f"{tmp_path}/docs"))
        assert sum(r.passages.n_removed > 0 for r in rows.collect()) == 19
        rows.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ReusedExchange [doc_id" in capsys.readouterr().out
