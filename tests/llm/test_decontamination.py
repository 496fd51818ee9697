"""Leaks against the full table of edit distances, on made-up texts."""

import random

from pricelake.llm.decontamination import ERROR_SHARE, contaminated, normalise


def least_edits(item: str, text: str) -> int:
    """Smallest edit distance between `item` and any part of `text`."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def expected(docs, items):
    found = set()
    for item_id, item in items:
        item = normalise(item or "")
        budget = int(ERROR_SHARE * len(item))
        for doc_id, text in docs:
            text = normalise(text or "")
            edits = least_edits(item, text) if budget else 0 if f" {item} " in f" {text} " else 1
            if item and edits <= budget:
                found.add((doc_id, item_id, edits))
    return found


def leaks(spark, docs, items):
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as item_id", "1 as edits")
    rows = [tuple(r) for r in contaminated(docs, items).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_edited_and_short_items(spark):
    pick = random.Random(6)
    words = ["river", "stone", "of", "a", "light", "Über", "seven", "years", "later", "it"]
    text = lambda n: " ".join(pick.choices(words, k=n))
    items = [(i, text(pick.choice([1, 2, 3, 8, 14]))) for i in range(12)] + [(12, None), (13, " -- "), (14, "ears"), (2, text(3))]
    docs = [(100, None), (101, ""), (102, "seven"), (103, "Seven, YEARS!")]
    for i in range(40):
        item = list(pick.choice(items)[1] or "")
        for _ in range(pick.randint(0, 1 + len(item) // 10)):
            at = pick.randrange(len(item) + 1)
            item[at : at + pick.randint(0, 1)] = pick.choice(["", "x", " "])
        docs.append((i, f"{text(3)} {''.join(item)} {text(2)}"))
    docs.append(docs[-1])
    found = leaks(spark, docs, items)
    assert found == expected(docs, items)
    assert len(found) > 40


def test_short_items_stand_in_whole_words(spark):
    assert leaks(spark, [(1, "years"), (2, "my ears!")], [(1, "Ears")]) == {(2, 1, 0)}


def test_empty_tables(spark):
    assert leaks(spark, [], [(1, "some words")]) == set()
    assert leaks(spark, [(1, "some words")], []) == set()
