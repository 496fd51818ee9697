"""Shared pieces of the text operators: table readers, word splitting and hashing.

Words are runs of anything but the six ASCII white-space characters, which is
exactly what `bytes.split()` separates, so every operator that counts words
works on UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the public byte-level vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents, and roughly characters, that one Python step holds at a time.
SLICE, SLICE_CHARS = 500, 2_000_000


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The chosen columns (all, if none is named) of `documents` under `root`."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `docs` has it in any case."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sliced(column: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column as short lists, null as the empty text."""
    some: list[str] = []
    chars = 0
    for text in column:
        some.append(text.as_py() or "")
        chars += len(some[-1])
        if len(some) >= SLICE or chars >= SLICE_CHARS:
            yield some
            some, chars = [], 0
    if some:
        yield some


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of `key`, which the batches come sorted by."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else []
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].column(key)[-1].as_py() != values[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.LIMIT:
            self[word] = value
        return value

    def of(self, words: Iterable[bytes], count: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, count)


class WordTable:
    """Vectors of words, computed once for each distinct word and then looked up.

    `compute` maps a list of words to a matrix with a row for each.  The table
    starts anew when it would pass LIMIT words, so a task's memory stays bounded.
    """

    LIMIT = 200_000

    def __init__(self, compute: Callable[[list], np.ndarray], width: int):
        self.compute, self.width = compute, width
        self.clear()

    def clear(self) -> None:
        self.known: dict = {}
        self.rows = np.zeros((0, self.width))

    def places(self, groups: list[Collection]) -> tuple[np.ndarray, np.ndarray]:
        """For each word of each group the number of the group and the word's place in `rows`."""
        distinct = set().union(*groups)
        if len(self.known) + len(new := list(distinct.difference(self.known))) > self.LIMIT:
            self.clear()
            new = list(distinct)
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.rows = np.concatenate([self.rows, self.compute(new)])
        sizes = [len(words) for words in groups]
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(groups)), np.int64, sum(sizes))
        return np.repeat(np.arange(len(groups)), sizes), at

    def sums(self, groups: list[Collection]) -> np.ndarray:
        """Per group of words the sum of their vectors."""
        owner, at = self.places(groups)
        columns = [np.bincount(owner, self.rows[at, k], len(groups)) for k in range(self.width)]
        return np.stack(columns, axis=1)


def sampled(docs: DataFrame, most: int, seed: str) -> DataFrame:
    """About `most` rows chosen by a hash of `doc_id`: the same rows in every run
    and on every executor, spread over the whole table; all rows if it has fewer."""
    share = min(1.0, most / max(1, docs.count()))
    slots = 1 << 30
    return docs.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(slots)) < int(share * slots))
