from itertools import count

from pricelake.llm.line_dedup import WORDS_PER_EDIT, dedup_lines

BASE = "one two three four five six seven eight nine ten"


def near(a: list[str], b: list[str]) -> bool:
    """Whether one word inserted, deleted or replaced makes the lists equal."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(docs: list[tuple]) -> dict:
    """Compares each line with all earlier ones."""
    earlier, out = [], {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            close = lambda other: min(len(words), len(other)) >= WORDS_PER_EDIT and near(words, other)
            if not words or not any(words == other or close(other) for other in earlier):
                kept.append(line)
            earlier.append(words)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_matches_comparison_with_every_earlier_line(spark):
    ids = count()
    texts = [
        BASE,
        "short line\n\n" + BASE.replace("four", "for") + "\nshort line",
        BASE + " eleven\n" + BASE.replace("one ", ""),
        "two one three four five six seven eight nine ten",
        BASE.replace("ten", "tan") + "\n" + BASE.replace("one", "won").replace("ten", "tan"),
        "short lines\nanother",
        None,
        "",
        "a  b",
        "a b",
        "same same same same same same same same\nsame same same same same same same same same",
        "one two three four five six seven\none two three four five six sevens",
        BASE.replace("five", "5") + " ",
        "\r\nlast\r\n\t\r\n\x0b\f\r\nlast\r",
        "long " * 20_000 + "\n" + "long " * 19_999 + "text\nx",
    ]
    docs = [(next(ids), text) for text in texts]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as row", "1 as gone")
    result = dedup_lines(frame)
    assert result.columns == ["doc_id", "text", "row", "gone"]
    assert {r.doc_id: r.text for r in result.collect()} == expected(docs)


def test_matches_on_generated_lines(spark):
    import random

    pick = random.Random(5)
    lines = [[pick.choice("abcde") for _ in range(pick.randint(7, 11))] for _ in range(40)]
    for _ in range(120):
        line = list(pick.choice(lines))
        at = pick.randrange(len(line))
        line[at : at + pick.randint(0, 1)] = [pick.choice("abcde")] * pick.randint(0, 2)
        lines.append(line)
    docs = [(i, "\n".join(" ".join(line) for line in lines[i * 8 : i * 8 + 8])) for i in range(20)]
    result = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == expected(docs)


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_of_a_row_give_equal_results(spark):
    docs = [(1, "a b\na b"), (2, "a b\nc"), (2, "a b\nc"), (None, "a b\na b")]
    found = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "a b"), (2, "c"), (2, "c"), (None, "a b\na b")], key=str)
