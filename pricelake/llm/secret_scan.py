"""Find secrets in texts: assigned passwords and tokens, access keys, long hex
strings, and strings that look random.

Everything runs as Spark SQL expressions.  Three fixed patterns give the first three
kinds.  For the last one, candidate strings are slid over with a window of WINDOW
characters; the window's Shannon entropy is kept up to date from the counts of the
character that enters and the one that leaves.  A candidate is reported if the
highest entropy reaches the limit of its character class, unless an allowed pattern
matches it or one of the other kinds covers it.  Entropy hardly tells short random
strings of letters from long words, so a lower limit holds for those with few of the
letter pairs that words are made of.

Positions count characters from 0; ends are exclusive.  A null text has no spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts

#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: All characters of candidates lie between these two.
FIRST, LAST = ord("+"), ord("z")
#: Character classes, the narrowest first, with the entropy in bits from which a string counts as random.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z]+$", 4.1), (r"^[A-Za-z0-9]+$", 3.7), (r"^.*$", 3.9))
#: Places where a letter pair starts that is common in European languages.  These 98 pairs make up about
#: half or more of most words and names in program code, but a seventh of random letters.
COMMON_PAIR = (
    r"(?i)(?=a[acdilnrstu]|be|c[aehio]|d[aeio]|e[adeilmnrstu]|ft|ge|h[aeir]|i[acegjlnost]|ke|l[aeilo]|"
    r"m[ae]|n[adegiost]|o[fmnorsu]|p[ae]|qu|r[aeios]|s[ceist]|t[aehiorstz]|u[enrs]|ve|zi)"
)
#: Letters with a smaller share of common pairs count as random from this entropy on.
WORDLIKE, UNLIKE_WORDS = 0.35, 3.0
#: Identifiers, placeholders, paths and hyphenated words are not secrets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|changeme|xxxx|(.)\1{7}",
    r"^[A-Za-z]*[-_/=+][A-Za-z_/=+-]*$",
    r"^[0-9+/_=-]+$",
)

SPANS = "array<struct<start: int, kind: int, end: int>>"


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches of a kind that do not overlap, as structs of start, kind and end.

    Assigned values must be long enough and strings of the last kind look random.

    Each extraction starts where the last one ended and takes the text before the
    match with it, so the lengths so far give the positions.
    """
    whole = rf"(?s)\G(.*?)({pattern})"
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(whole), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(whole), F.lit(2)).alias("hit"),
        (F.regexp_extract_all(text, F.lit(whole), F.lit(3)) if kind == 0 else F.array().cast("array<string>")).alias("value"),
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = {0: F.length(piece["value"]) >= SHORTEST_VALUE, 3: looks_random(piece["hit"])}.get(kind, F.lit(True))
        found = F.when(kept, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    walked = F.aggregate(pieces, begin, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(SPANS))


def highest_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits, of any WINDOW characters in a row.

    With counts c, the entropy is log2(n) - sum(c * log2(c)) / n, and only the counts and terms
    of the entering and the leaving character change from one window to the next.  The counts
    of all characters that candidates may have are kept as the characters of one short string.
    """
    term = F.array(*(F.lit(0.0 if c == 0 else c * math.log2(c)) for c in range(WINDOW + 1)))
    zero = ord("A")
    count = lambda counts, place: F.ascii(F.substring(counts, place, F.lit(1))) - zero
    changed = lambda counts, place, to: F.overlay(counts, F.char(to + zero), place, 1)

    def walk(places: Column) -> Column:
        def leave(state: Column, at: Column) -> Column:
            place = F.get(places, at - WINDOW)
            old = count(state["counts"], place)
            less = F.struct(
                changed(state["counts"], place, old - 1).alias("counts"), (state["sum"] - term[old] + term[old - 1]).alias("sum")
            )
            return F.when(at >= WINDOW, less).otherwise(F.struct(state["counts"].alias("counts"), state["sum"].alias("sum")))

        def enter(left: Column, lowest: Column, at: Column) -> Column:
            place = places[at]
            old = count(left["counts"], place)
            total = left["sum"] - term[old] + term[old + 1]
            return F.struct(
                changed(left["counts"], place, old + 1).alias("counts"),
                total.alias("sum"),
                F.when(at >= WINDOW - 1, F.least(lowest, total)).otherwise(lowest).alias("lowest"),
            )

        def step(state: Column, at: Column) -> Column:
            # As an array's only item, what is left is worked out once and not for every use.
            return F.transform(F.array(leave(state, at)), lambda left: enter(left, state["lowest"], at))[0]

        begin = F.struct(
            F.lit(chr(zero) * (LAST - FIRST + 1)).alias("counts"),
            F.lit(0.0).alias("sum"),
            F.lit(WINDOW * math.log2(WINDOW)).alias("lowest"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), begin, step, lambda s: s["lowest"])

    places = F.transform(F.split(string, ""), lambda letter: F.ascii(letter) - FIRST + 1)
    return F.lit(math.log2(WINDOW)) - F.transform(F.array(places), walk)[0] / WINDOW


def looks_random(string: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    pairs = F.regexp_count(string, F.lit(COMMON_PAIR))
    unlike_words = string.rlike(r"^[A-Za-z]+$") & (pairs < WORDLIKE * (F.length(string) - 1))
    limit = F.when(unlike_words, UNLIKE_WORDS).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return F.when(allowed, False).otherwise(highest_entropy(string) >= limit)


def find_secrets(text: Column) -> Column:
    """All spans of a text column, by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    fixed = F.concat(spans(text, ASSIGN, 0), spans(text, ACCESS, 1), spans(text, HEX, 2))
    random = spans(text, CANDIDATE, 3)
    # The fixed kinds stand first in the array, so a filter can tell what they cover.
    both = F.transform(F.array(F.struct(fixed.alias("fixed"), random.alias("random"))), _uncovered)
    return F.array_sort(both[0])


def _uncovered(found: Column) -> Column:
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    alone = F.filter(found["random"], lambda r: ~F.exists(found["fixed"], lambda f: meets(r, f)))
    return F.concat(found["fixed"], alone)


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(found, one), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number of secrets of each fixed kind in every document, a digest of their spans, and all spans."""
    docs = texts.documents(spark, root, "doc_id", "text")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
