import random
import re
from collections import Counter

import pytest

from pricelake.llm import phrases


def expected(docs) -> list[tuple]:
    """Counts every phrase of up to three words."""
    counts = {}
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            count = counts.setdefault("und" if lang is None else lang, Counter())
            count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        n = sum(times for phrase, times in count.items() if len(phrase) == 1)
        often, rows = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}, []
        for phrase, a in often.items():
            if any(len(x) == 3 > len(phrase) and phrase in (x[:2], x[1:]) and 2 * b >= a for x, b in often.items()):
                continue
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[: phrases.PLACES], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def found(spark, docs) -> list[tuple]:
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    return sorted(map(tuple, phrases.collocations(frame).collect()))


def documents(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    words = ["the", "The", "New", "york", "city", "É", "é", " x", "\x00", "o'k", *(f"w{i}" for i in range(12))]

    def text(most: int) -> str:
        drawn = (words[int(len(words) * pick.random() ** 2)] + pick.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(most))
        return "".join(drawn) + pick.choice(["", "new York city", "the the the the", "."])

    docs = [(pick.choice(["en", "de", None, ""]), text(pick.randrange(60))) for _ in range(500)]
    return docs + [("en", None), ("en", ""), ("fr", "..."), ("en", text(20_000)), *[("de", "same line here")] * 40]


def test_matches_counting_every_phrase(spark):
    docs = documents(1)
    rows = expected(docs)
    assert len(rows) > 300 and found(spark, docs) == rows


def test_small_pieces_and_few_places(spark, monkeypatch):
    for name, value in {"HELD": 500, "PIECE": 50, "PLACES": 7}.items():
        monkeypatch.setattr(phrases, name, value)
    docs = documents(2)
    assert found(spark, docs) == expected(docs)


@pytest.mark.parametrize("docs", [[], [("en", None)], [("en", "a b " * 4)]])
def test_nothing_frequent(spark, docs):
    assert found(spark, docs) == []


def test_many_words_are_sorted_like_few():
    stream = phrases.np.array([random.randrange(5) for _ in range(3000)] + [0])
    few, many = (phrases.sorted_sequences(stream, most) for most in (5, 1 << 21))
    assert all((a == b).all() for a, b in zip(few, many))
