"""Scores for junk and for abusive documents, learned from weak labels.

Several heuristic labellers vote on each document of a sample, or abstain.
Expectation-maximisation estimates how reliable each labeller is and how likely each
document is bad; where reviewed labels exist, they are held fixed.  Those likelihoods
train a linear scorer on hashed features of the text alone, which then
scores every document.

Fitting reads at most SAMPLE documents, chosen by a hash of `doc_id` over the whole
table.  Null and empty texts have no features, and like texts of white space alone they
are marked as junk and not kept.  Repeated rows get equal scores, each in its own row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts
from pricelake.llm.quality_rules import SYMBOLS, repeated_words

SAMPLE = 20_000
SLOTS = 1 << 18
ROUNDS, EPOCHS = 50, 4
TASKS = ("junk", "abuse")
#: How much a document counts in training if no labeller voted on it and nobody reviewed it.
#: Silence is weak evidence: labellers that know few languages are silent on the others.
SILENT = 0.05

#: Words that insult people, in English, German, French and Spanish.
INSULTS = frozenset(
    """idiot idiots moron morons loser losers clown scum stupid dumb imbecile
    idioten trottel dummkopf versager abschaum dumm
    idiote imbécile crétin abruti débile stupide
    idiota imbécil estúpido estúpida tonto perdedor escoria""".split()
)
#: Words of contempt in the same languages; some are insults, too.
CONTEMPT = frozenset(
    """trash garbage scum pathetic worthless disgusting stupid filthy vermin loser
    erbärmlich widerlich wertlos abschaum ungeziefer
    ordure minable pathétique répugnant vermine
    basura patético asqueroso inútil escoria""".split()
)
#: Ways to silence or drive away whoever is addressed.
COMMANDS = re.compile(
    r"\b(shut up|get lost|go to hell|halt die klappe|halt den mund|verpiss dich"
    r"|ferme-la|ta gueule|va au diable|cállate|lárgate|vete al diablo)\b"
)


def _vote(value: float, fine_to: float, bad_from: float) -> int:
    return 1 if value >= bad_from else -1 if value <= fine_to else 0


def votes(text: str) -> dict[str, tuple[int, ...]]:
    """What the heuristic labellers say for each task: 1 bad, -1 fine, 0 nothing."""
    words = text.encode().split()
    n = max(1, len(words))
    letters = sum(map(str.isalpha, text)) or 1
    lower = text.lower()
    plain = re.findall(r"[^\W\d_]+", lower)
    sentences = len(re.findall(r"[.!?]+", text)) or 1
    return {
        "junk": (
            _vote(repeated_words(words) / n, 0.05, 0.3),
            _vote(sum(map(text.count, SYMBOLS)) / n, 0.02, 0.1),
            _vote(sum(map(str.isupper, text)) / letters, 0.2, 0.6),
        ),
        "abuse": (
            _vote(sum(word in INSULTS for word in plain), -1, 1),
            _vote(sum(word in CONTEMPT for word in plain), -1, 1),
            _vote(len(COMMANDS.findall(lower)), -1, 1),
            _vote(text.count("!") / sentences, -1, 0.5),
        ),
    }


def likelihoods(ballots: np.ndarray, reviewed: np.ndarray) -> np.ndarray:
    """Probability that each row is bad, from its votes (-1, 0 or 1 in each column).

    `reviewed` is 1 for rows known to be bad, -1 for fine ones and 0 for the others.

    Expectation-maximisation starts from the share of bad votes.  Each labeller has
    its own chances of each vote on bad and on fine rows.
    """
    cast = (ballots != 0).sum(axis=1)
    known, truth = reviewed != 0, reviewed > 0
    bad = np.where(known, truth, ((ballots == 1).sum(axis=1) + 0.1) / (cast + 0.5))
    shown = np.stack([ballots == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(ROUNDS):
        odds = np.log((bad.sum() + 1) / ((1 - bad).sum() + 1))
        chances = [np.einsum("i,ijk->jk", weight, shown) + 0.5 for weight in (bad, 1 - bad)]
        ratio = np.log(chances[0] / chances[0].sum(axis=1, keepdims=True))
        ratio -= np.log(chances[1] / chances[1].sum(axis=1, keepdims=True))
        found = 1 / (1 + np.exp(-np.clip(odds + np.einsum("ijk,jk->i", shown, ratio), -30, 30)))
        bad = np.where(known, truth, found)
    return bad


def features(text: str) -> set[str]:
    """A text's distinct words in lower case, and marks for how it is built."""
    words = text.encode().split()
    n = max(1, len(words))
    shape = {
        "repeats": repeated_words(words) / n,
        "symbols": sum(map(text.count, SYMBOLS)) / n,
        "capitals": sum(map(str.isupper, text)) / max(1, len(text)),
    }
    return {*text.lower().split(), *(f"\n{name}{min(5, int(10 * value))}" for name, value in shape.items())}


def slots(feature: str) -> list[int]:
    """Weights that a feature uses: its own, and for words one for the first five letters."""
    parts = [feature] if feature[:1] == "\n" else [feature.strip(".,;:!?"), f"{feature[:5]}\n"]
    return [xxhash.xxh3_64_intdigest(part.encode()) % SLOTS for part in parts]


@dataclass
class Scorer:
    """Linear weights per task; the last one is the constant."""

    weights: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], bad: np.ndarray, trust: np.ndarray) -> Scorer:
        """Logistic regression by stochastic gradient steps that adapt to each weight.

        `bad` and `trust` have a row for each document and a column for each task: the
        probability to learn, and how much it counts.
        """
        weights = np.zeros((bad.shape[1], SLOTS + 1))
        slope = np.full_like(weights, 1e-2)
        order = np.random.default_rng(7)
        for _ in range(EPOCHS):
            for i in order.permutation(len(rows)):
                at = rows[i]
                for task in range(len(weights)):
                    step = 1 / (1 + np.exp(-np.clip(weights[task, at].sum(), -30, 30))) - bad[i, task]
                    step *= trust[i, task]
                    slope[task, at] += step * step
                    weights[task, at] -= 0.1 * step / np.sqrt(slope[task, at])
        return cls(weights)

    def of(self, owner: np.ndarray, used: np.ndarray, count: int) -> np.ndarray:
        """Sums of the weights that each of `count` texts uses, each weight once, as in fitting.

        Each row of `used` holds the weights of a feature of text `owner`.
        """
        text, slot = np.divmod(np.unique(owner[:, None] * (SLOTS + 1) + used), SLOTS + 1)
        return np.stack([np.bincount(text, task[slot], count) for task in self.weights], axis=1)


def fit(docs: DataFrame, labels: DataFrame | None = None) -> Scorer:
    """Fit on a sample of `docs` (doc_id, text); `labels` (doc_id, quality, toxic) may cover some."""
    sample = texts.sampled(docs.select("doc_id", "text").filter("text is not null"), SAMPLE, "quality")
    reviewed = (F.lit(0), F.lit(0))
    if labels is not None:
        few = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        sample = sample.join(few, "doc_id", "left")
        reviewed = (F.coalesce(1 - 2 * F.col("quality"), F.lit(0)), F.coalesce(2 * F.col("toxic") - 1, F.lit(0)))
    prepared = _prepare(F.col("text"))
    rows = sample.select(prepared.alias("p"), *(x.alias(name) for x, name in zip(reviewed, TASKS))).toArrow()
    if not rows.num_rows:
        return Scorer(np.zeros((len(TASKS), SLOTS + 1)))
    found = rows.flatten()
    bad, trust = [], []
    for task in TASKS:
        ballots, known = np.array(found.column(f"p.{task}").to_pylist(), int), rows.column(task).to_numpy()
        bad.append(likelihoods(ballots, known))
        trust.append(np.where(ballots.any(axis=1) | (known != 0), 1.0, SILENT))
    return Scorer.fit(_lists(found.column("p.slots")), np.stack(bad, axis=1), np.stack(trust, axis=1))


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column of integers, as views of its memory: a sample holds millions of numbers."""
    parts = ((part.values.to_numpy(), part.offsets.to_numpy()) for part in column.chunks)
    return [values[start:end] for values, ends in parts for start, end in zip(ends, ends[1:])]


def _prepare(text: Column) -> Column:
    """Votes of a text, and the weights that it uses: those of its features and the constant."""

    @F.arrow_udf("slots array<int>, junk array<int>, abuse array<int>")
    def prepared(column: pa.Array) -> pa.Array:
        rows = [(votes(text), features(text)) for some in texts.sliced(column) for text in some]
        used = [sorted({SLOTS, *(slot for feature in found for slot in slots(feature))}) for _, found in rows]
        parts = [used, *([list(cast[task]) for cast, _ in rows] for task in TASKS)]
        return pa.StructArray.from_arrays([pa.array(x, pa.list_(pa.int32())) for x in parts], ["slots", *TASKS])

    return prepared(text)


def score(text: Column, scorer: Scorer) -> Column:
    """Struct of `junk` and `abuse`, each the probability that the text is bad in that way."""

    @F.arrow_udf("junk double, abuse double")
    def scored(column: pa.Array) -> pa.Array:
        total = [np.zeros((0, len(TASKS)))]
        for some in texts.sliced(column):
            owner, at = table.places([features(text) for text in some])
            total.append(scorer.of(owner, table.rows[at].astype(np.int64), len(some)))
        chance = 1 / (1 + np.exp(-np.clip(np.concatenate(total), -30, 30)))
        return pa.StructArray.from_arrays([pa.array(x) for x in chance.T], list(TASKS))

    # Marks use one weight, and the constant fills their second place; every text has marks.
    table = texts.WordTable(lambda found: np.array([[*slots(feature), SLOTS][:2] for feature in found]), 2)
    return scored(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its chances of being junk and abusive; `kept` if both are below a half."""
    docs = texts.documents(spark, root, "doc_id", "text")
    scorer = fit(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    scored = docs.select("doc_id", "text", score(F.col("text"), scorer).alias("found"))
    empty = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    junk = F.when(empty, 1.0).otherwise(F.col("found.junk"))
    return scored.select(
        "doc_id",
        junk.alias("junk"),
        F.col("found.abuse").alias("abuse"),
        ((junk < 0.5) & (F.col("found.abuse") < 0.5)).alias("kept"),
    )
