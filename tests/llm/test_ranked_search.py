import math
import random
import re
from collections import Counter

import pytest

from pricelake.llm import ranked_search


def terms(text) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items) -> list[tuple]:
    """Scores every document for every item."""
    counts = [(doc_id, Counter(found)) for doc_id, text in docs if (found := terms(text))]
    n, total = len(counts), sum(count.total() for _, count in counts)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, count in counts:
            m, score = 75 + 25 * count.total() * n // total, 0
            for term in terms(text):
                if tf := count[term]:
                    df = sum(term in other for _, other in counts)
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            scored += [(-score, math.inf if doc_id is None else doc_id)] * (score > 0)
        best = sorted(scored)[:20]
        out += [(item_id, rank, None if doc == math.inf else doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(out)


def found(spark, docs, items) -> list[tuple]:
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, ranked_search.search(frame, spark.createDataFrame(items, "item_id long, text string")).collect()))


def tables(seed: int) -> tuple[list, list]:
    pick = random.Random(seed)
    words = [[f"{lang}{i}" for i in range(60)] for lang in ("a", "É", "x7", "z")]

    def text(most: int) -> str:
        some = pick.choice(words)
        return pick.choice([" ", ", ", "-"]).join(some[int(len(some) * pick.random() ** 2)] for _ in range(pick.randrange(most)))

    docs = [(i, text(80)) for i in range(400)] + [(i + 400, "A1 a2, a3") for i in range(30)]
    docs += [(900, None), (901, ""), (902, "!?"), (903, "a1 " * 5000), (904, "É1 " + text(3000)), (905, "\x85a1 ")]
    return docs, [(i, text(25)) for i in range(40)] + [(70, None), (71, "a1 a1 A2"), (72, "nowhere"), (73, "a3 " * 300)]


def test_matches_scores_of_all_pairs(spark):
    docs, items = tables(1)
    assert found(spark, docs, items) == expected(docs, items)


def test_several_blocks(spark, monkeypatch):
    docs, items = tables(2)
    monkeypatch.setattr(ranked_search, "BLOCK", 3000)
    assert found(spark, docs, items) == expected(docs, items)


def test_scores_beyond_the_exact_doubles(spark):
    docs = [(i, "a " * i + "b " * (40 - i)) for i in range(1, 30)] + [(50, "c")]
    often = 4_000_000
    once = {doc_id: score for _, _, doc_id, score in expected(docs, [(1, "a")])}
    rows = found(spark, docs, [(1, "a " * often)])
    assert {row[2]: row[3] for row in rows} == {row[2]: often * once[row[2]] for row in rows} and len(rows) == 20


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]), ([(1, "a")], [(1, None)])])
def test_nothing_to_rank(spark, docs, items):
    assert found(spark, docs, items) == []


def test_repeated_and_missing_ids(spark):
    docs = [(None, "a b"), (5, "a b"), (5, "a b"), (3, "a b"), (4, "c")]
    rows = found(spark, docs, [(1, "a"), (1, "a"), (1, "b c")])
    assert [row[:3] for row in sorted(rows, key=lambda row: row[1])] == [(1, 1, 3), (1, 2, 5), (1, 3, 5), (1, 4, None)]
