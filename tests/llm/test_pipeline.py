"""Each stage of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
pick = random.Random(1)
WORDS = ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(3, 8))) for _ in range(900)]


def prose(start: int, n: int = 40) -> str:
    return " ".join(WORDS[start : start + n])


@pytest.fixture()
def docs(spark):
    return lambda *texts: spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def left(frame) -> dict:
    return {r.doc_id: r.text for r in frame.collect()}


def test_good_documents(spark, docs):
    table = docs(prose(0), "few words", None, "", "one two three four five " * 9, f"{prose(50, 12)}\nx\nx")
    kept = pipeline.good_documents(spark, table.selectExpr("*", "1 as rules_ledger"), "")
    assert kept.columns == [*table.columns, "rules_ledger"]
    assert left(kept).keys() == {0, 5}


def test_first_lines(spark, docs):
    table = docs(prose(0), f"{prose(0)}\r\n\r\n", f"{prose(0)}\nnine words " + prose(60, 7), f"{prose(0)}\n{prose(80, 10)}")
    kept = pipeline.first_lines(spark, table, "")
    assert left(kept) == {0: prose(0), 3: prose(80, 10)}
    assert all(r.n_chars == len(r.text) for r in kept.collect())


def test_one_of_each_group(spark, docs):
    copy = prose(0, 99)
    table = docs(copy, prose(200), f"{copy} more", copy, prose(300))
    assert left(pipeline.one_of_each_group(spark, table, "")).keys() == {0, 1, 4}


def test_tokenised_texts_go_to_one_python_worker(spark, docs):
    coded = pipeline.tokenised(spark, docs(prose(0), None, ""), "")
    assert coded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.n_tokens > 0, r.decodes) for r in coded.orderBy("doc_id").collect()] == [(True, True), (False, None), (False, True)]


def test_whole_run(spark, docs, tmp_path):
    item = prose(500, 20)
    table = docs(prose(0), f"{prose(100)} {item} {prose(150)}", "few", None, prose(0) + " end", prose(300) + " 東京 🙂")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert rows.keys() == {0, 5}
    assert all(r.decodes and r.n_tokens == len(r.token_ids) > 0 for r in rows.values())
