"""Finds documents that hold passages of a benchmark, also edited ones.

Every sequence of four words of a test item is a seed. Where one occurs in a
document, the text around it is aligned with the item word by word
(Smith-Waterman); the alignment's share of a perfect score tells how much of the
item is there. Seeds of common phrases cost little: a text is aligned only if it
has enough of the item's words at all, which rules out no match. Items are taken
in blocks of bounded size, and texts never leave their task.

Case and punctuation are ignored. Items of fewer than four words, and null
ones, match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.tables import read_table
from groovestore.llm.words import Words, row_slices, split_words, window_hashes

SEED_WORDS = 4
LEAK_SCORE = 0.5
BLOCK_ITEMS = 5_000
BLOCK_CHARS = 20_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


def _plain_words(texts: pa.Array) -> Words:
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[\pP\pS]+", " "))


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places where a seed-length window fits its row, and the hashes of all windows."""
    grams = window_hashes(words.hashes, SEED_WORDS)
    row = np.searchsorted(words.first, np.arange(len(grams)), "right") - 1
    return np.flatnonzero(np.arange(len(grams)) + SEED_WORDS <= words.first[row + 1]), grams


def align(item: np.ndarray, text: np.ndarray) -> float:
    """The best local alignment of two word sequences as a share of the item's perfect score."""
    step = -GAP * np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1), 0.0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + step) - step
        best = max(best, float(row.max()))
    return best / (MATCH * len(item))


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The integers from each start up to its stop, one range after the other."""
    size = stop - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


@dataclass
class Items:
    """A block of test items: item i has the id ids[i] and the word hashes words[first[i]:first[i + 1]].

    `seeds` are sorted hashes, each with its item.
    """

    ids: list[int | None]
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    item: np.ndarray

    @staticmethod
    def of(ids: list[int | None], texts: list[str | None]) -> Items:
        words = _plain_words(pa.array(texts, pa.string()))
        at, grams = _seeds(words)
        order = at[np.argsort(grams[at], kind="stable")]
        return Items(ids, words.hashes, words.first, grams[order], np.searchsorted(words.first, order, "right") - 1)

    def hits(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of `texts`, the places where a seed starts, and the seed's hash there."""
        words = _plain_words(texts)
        at, grams = _seeds(words)
        found = at[np.isin(grams[at], self.seeds)] if len(self.seeds) else at[:0]
        return words, found, grams[found]

    def candidates(self, seeds: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The items that have one of `seeds` and enough words in `text` to reach LEAK_SCORE."""
        seeds = np.unique(seeds)
        items = np.unique(self.item[_ranges(np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right"))])
        start, stop = self.first[items], self.first[items + 1]
        known = np.isin(self.words[_ranges(start, stop)], text)
        size = stop - start
        return items[np.add.reduceat(known, np.cumsum(size) - size, dtype=np.int64) >= LEAK_SCORE * size]

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(row, item number, score) of every text and item that share a seed and align with at least LEAK_SCORE."""
        out = []
        for a, b in row_slices(texts):
            words, at, seed = self.hits(texts[a:b])
            ends = np.searchsorted(at, words.first)
            for r in np.flatnonzero(np.diff(ends)).tolist():
                text = words.hashes[words.row(r)]
                places, seeds = at[ends[r] : ends[r + 1]] - words.first[r], seed[ends[r] : ends[r + 1]]
                for i in self.candidates(seeds, text).tolist():
                    score = self._score(self.words[self.first[i] : self.first[i + 1]], text, places, seeds)
                    if score >= LEAK_SCORE:
                        out.append((a + r, i, score))
        return out

    @staticmethod
    def _score(item: np.ndarray, text: np.ndarray, places: np.ndarray, seeds: np.ndarray) -> float:
        """The best alignment of `item` around those `places` of `text` where one of its seeds starts."""
        near = places[np.isin(seeds, window_hashes(item, SEED_WORDS))]
        # An alignment that reaches LEAK_SCORE covers at most twice the item's length.
        reach, best = 2 * len(item), 0.0
        for group in np.split(near, np.flatnonzero(np.diff(near) > 2 * reach) + 1):
            area = text[max(int(group[0]) - reach, 0) : int(group[-1]) + reach]
            if np.isin(item, area).mean() >= LEAK_SCORE:
                best = max(best, align(item, area))
        return best


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items of `benchmark` (item_id, text) in blocks."""
    ids, texts, held = [], [], 0
    for r in benchmark.select("item_id", "text").where("text IS NOT NULL").orderBy("item_id", "text").toLocalIterator():
        ids.append(r["item_id"])
        texts.append(r["text"])
        held += len(r["text"])
        if len(ids) >= BLOCK_ITEMS or held >= BLOCK_CHARS:
            yield Items.of(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield Items.of(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) of all documents and items that share four words in a row and align with at least LEAK_SCORE.

    Null and empty texts match nothing; rows that repeat give repeated results.
    """
    schema = "doc_id long, item_id long, score double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = items.matches(batch.column(1))
                rows = pa.array([m[0] for m in good], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array([items.ids[m[1]] for m in good], pa.int64()), pa.array([m[2] for m in good], pa.float64())],
                    ["doc_id", "item_id", "score"],
                )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no test item."""
    clean = docs
    for items in item_blocks(benchmark):

        clean = clean.where(~_leaks(items)("text"))
    return clean


def _leaks(items: Items):
    @F.pandas_udf("boolean")
    def leaks(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), bool)
        out[[m[0] for m in items.matches(pa.array(texts, pa.string()))]] = True
        return pd.Series(out)

    return leaks


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the alignment score."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
