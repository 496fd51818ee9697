import random

from pricelake.llm import ngram_join
from pricelake.llm.components import components


def shingle_set(text) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs: list[tuple]) -> dict:
    """Compares all pairs and follows the links."""
    sets = {doc_id: shingle_set(text) for doc_id, text in docs}
    root = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[a]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {doc_id: (len(sets[doc_id]), root[doc_id]) for doc_id in sets}


def found(spark, docs) -> dict:
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame).collect()}


def copies(pick: random.Random, bases: int, each: int) -> list[str]:
    out = []
    for _ in range(bases):
        words = [f"w{pick.randrange(10**6)}" for _ in range(pick.choice([3, 5, 6, 30, 200, 600]))]
        for _ in range(each):
            changed = list(words)
            for _ in range(pick.randrange(1 + len(words) // 25)):
                changed[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
            out.append(" ".join(changed))
    pick.shuffle(out)
    return out


def test_matches_all_pairs(spark):
    texts = [*copies(random.Random(1), 25, 8), None, "", " \n", "A b", "a B", "é É", "É é", "x " * 400, "x " * 300]
    docs = list(enumerate(texts, 5))
    assert found(spark, docs) == expected(docs)


def test_groups_above_the_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK", 4)
    docs = list(enumerate(copies(random.Random(2), 4, 40)))
    assert found(spark, docs) == expected(docs)


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_rows_without_an_id_stay_alone(spark):
    frame = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None), (4, "a b c"), (6, "a b c")], "doc_id long, text string")
    rows = sorted(map(str, map(tuple, ngram_join.similar_groups(frame).collect())))
    assert rows == ["(4, 1, 4)", "(6, 1, 4)", "(None, 0, None)", "(None, 1, None)", "(None, 1, None)"]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    rows = components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.id: r.component for r in rows} == {i: 0 if i < 100 else 100 for i in [*range(61), *range(100, 130)]}
    assert len(rows) == 91
