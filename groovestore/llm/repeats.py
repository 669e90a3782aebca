"""Removal of passages that repeat across documents.

A window of 20 words that also starts earlier, in a document with a smaller id
or further up in the same one, is a repeat; the words it covers are removed.
Comparing all windows would move many times the corpus, so they are found by
doubling: only texts whose 5-word sequences repeat are looked at for 10-word
sequences, and only the places where those repeat are hashed in full. At each
length a window is represented by the smallest hash of its sequences of that
length. Equal windows have equal representatives, so none is missed.

Documents are ordered by (doc_id, digest of the text), null ids first. Rows
equal in both are the same document: neither starts earlier. Exact copies of an
earlier text are settled by their digest and are not compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.tables import read_table
from groovestore.llm.words import row_slices, split_words, window_hashes
from groovestore.session import new_work_dir

WINDOW = 20
SHORTEST = 5
_NO_ID = -(2**63)
_BATCH = Iterator[pa.RecordBatch]


def _identified(docs: DataFrame) -> DataFrame:
    """(id, digest, text) of every row."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("digest"), "text"
    )


def _runs(words, window: int, length: int, allowed: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same representative: (row, first window, windows, representative).

    Windows lie within a row; `allowed` marks the ones to look at.
    """
    n = len(words.hashes)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.arange(max(0, n - window + 1))
    fits = start + window <= words.first[row[: len(start)] + 1]
    start = start[fits if allowed is None else fits & allowed[: len(start)]]
    grams = window_hashes(words.hashes, length)
    if not len(start):
        return start, start, start, start
    best, at = grams[start], start.copy()
    for k in range(1, window - length + 1):
        other = grams[start + k]
        less = other < best
        best = np.where(less, other, best)
        at[less] = start[less] + k
    cut = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(start) != 1) | (np.diff(row[start]) != 0)])
    return row[start[cut]], start[cut], np.diff(np.r_[cut, len(start)]), best[cut].view(np.int64)


def _mark(words, runs: pa.Array) -> np.ndarray:
    """Marks the windows in `runs`, a list per row of `place << 20 | count`."""
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    counts = np.diff(runs.offsets.to_numpy())
    packed = runs.flatten().to_numpy()
    start = (packed >> 20) + np.repeat(words.first[:-1], counts)
    np.add.at(marks, start, 1)
    np.add.at(marks, start + (packed & 0xFFFFF), -1)
    return np.cumsum(marks)[:-1] > 0


def _repeated_texts(texts: DataFrame, window: int) -> DataFrame:
    """Ids of documents in which some sequence of SHORTEST words represents a window here and elsewhere."""

    def run(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(1)):
                words = split_words(batch.column(1)[a:b])
                row, _, _, gram = _runs(words, window, min(SHORTEST, window), None)
                ids = batch.column(0)[a:b].to_numpy()[row] if len(row) else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(gram, pa.int64()), pa.array(ids, pa.int64())], ["gram", "id"])

    grams = texts.select("id", "text").mapInArrow(run, "gram long, id long")
    repeated = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    return grams.join(repeated, "gram").select("id").distinct()


def _repeated_runs(texts: DataFrame, window: int, length: int) -> DataFrame:
    """(id, digest, runs): the windows whose representative of `length` words occurs more than once."""

    def run(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                words = split_words(part.column(2))
                row, start, count, gram = _runs(words, window, length, _mark(words, part.column(3)) if part.num_columns > 3 else None)
                runs = (start - words.first[row]) << 20 | count
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(gram, pa.int64()), pa.array(runs, pa.int64())],
                    ["id", "digest", "gram", "run"],
                )

    runs = texts.mapInArrow(run, "id long, digest long, gram long, run long")
    repeated = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    return runs.join(repeated, "gram").groupBy("id", "digest").agg(F.collect_set("run").alias("runs"))


def _first_windows(texts: DataFrame, window: int) -> DataFrame:
    """(id, digest, first): of the windows in `runs` of `texts`, those whose words start nowhere earlier.

    The others are the repeats. Asking for the first ones takes a single aggregation, however often a window occurs.
    """

    def run(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                words = split_words(part.column(2))
                start = np.flatnonzero(_mark(words, part.column(3)))
                row = np.searchsorted(words.first, start, "right") - 1
                keys = [pa.array(window_hashes(words.hashes, window, seed)[start].view(np.int64)) for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(start - words.first[row]), *keys],
                    ["id", "digest", "start", "k1", "k2"],
                )

    windows = texts.mapInArrow(run, "id long, digest long, start long, k1 long, k2 long")
    first = windows.groupBy("k1", "k2").agg(F.min(F.struct("id", "digest", "start")).alias("w")).select("w.*")
    return first.groupBy("id", "digest").agg(F.collect_set(F.expr("start << 20 | 1")).alias("first"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _search(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """(id, digest, n_removed, kept) of the texts that lose words, and (id, digest) of exact copies of earlier ones."""
    every = _identified(docs)
    # Texts that occur again are the only ones listed here, under a digest wide enough to stand for the text.
    sums = every.where("text IS NOT NULL").select("id", "digest", F.sha2("text", 256).alias("sum"))
    origin = F.struct("id", "digest")
    first = sums.groupBy("sum").agg(F.min(origin).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = _stored(sums.join(first, "sum").where(origin > F.col("origin")).select("id", "digest").distinct(), "copied-texts")
    ids = _repeated_texts(every, window)
    chosen = _stored(ids, "texts-with-repeats")
    texts = _stored(every.join(chosen.hint("merge"), "id", "left_semi").join(copies, ["id", "digest"], "left_anti"), "candidate-texts")

    candidates, length = texts, 2 * SHORTEST
    while length < window:
        runs = _stored(_repeated_runs(candidates, window, length), "repeated-runs")
        candidates, length = texts.join(runs, ["id", "digest"]), 2 * length
    if candidates is texts:
        candidates = texts.join(_stored(_repeated_runs(texts, window, min(SHORTEST, window)), "repeated-runs"), ["id", "digest"])
    first = _stored(_first_windows(candidates, window), "first-windows")

    def cut(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                words = split_words(part.column(2))
                marks = np.cumsum(_mark(words, part.column(3)) & ~_mark(words, part.column(4)))
                covered = marks - np.r_[np.zeros(min(window, len(marks)), np.int64), marks[:-window]] > 0
                kept = [words.text(np.flatnonzero(~covered[words.row(i)]) + words.first[i]) for i in range(b - a)]
                removed = [int(covered[words.row(i)].sum()) for i in range(b - a)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["id", "digest", "n_removed", "kept"],
                )

    schema = "id long, digest long, n_removed long, kept string"
    marked = candidates.join(first, ["id", "digest"], "left").withColumn("first", F.coalesce("first", F.array().cast("array<long>")))
    partly = marked.dropDuplicates(["id", "digest"]).mapInArrow(cut, schema)
    return partly.where("n_removed > 0"), copies


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, digest, n_removed, kept) of the documents that lose words; `kept` joins the other words by a space.

    `id` is the doc_id, or the smallest long for null; `digest` is xxhash64 of
    the text. Null, empty and short texts have no windows and lose nothing.
    """
    partly, copies = _search(docs, window)
    wholly = (
        _identified(docs).select("id", "digest", word_count(plain_words("text")).alias("n_removed"))
        .where(F.col("n_removed") >= window)
        .join(copies, ["id", "digest"], "left_semi")
        .dropDuplicates(["id", "digest"])
        .withColumn("kept", F.lit(""))
    )
    return partly.unionByName(wholly)


def plain_words(text: str) -> Column:
    """The words of a text column joined by one space; null gives the empty text."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def word_count(plain: Column) -> Column:
    """The number of words of what `plain_words` gave."""
    return F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1).cast("long")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` with repeated passages cut from `text`; texts that lose nothing stay as they are."""
    found = _stored(find_repeats(docs, window).select(F.col("id").alias("__id"), F.col("digest").alias("__digest"), F.col("kept").alias("__kept")), "cut-texts")
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)) == F.col("__id")) & (F.xxhash64("text") == F.col("__digest"))
    return docs.join(found, same, "left").withColumn("text", F.coalesce("__kept", "text")).select(docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of those kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    partly, copies = _search(docs, WINDOW)
    # A copy loses all its words if it has a window at all, which its word count below decides.
    found = partly.select("id", "digest", "n_removed", F.sha2("kept", 256).alias("cut_sha256")).unionByName(
        copies.select("id", "digest", F.lit(None).cast("long").alias("n_removed"), F.sha2(F.lit(""), 256).alias("cut_sha256"))
    )
    every = _identified(docs).select("id", "digest", plain_words("text").alias("plain")).select(
        "id", "digest", word_count(F.col("plain")).alias("n_words"), F.sha2("plain", 256).alias("sha256")
    )
    cut = F.col("cut_sha256").isNotNull() & (F.col("n_words") >= WINDOW)
    return every.join(found, ["id", "digest"], "left").select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"),
        "n_words",
        F.when(cut, F.coalesce("n_removed", "n_words")).otherwise(F.lit(0)).cast("long").alias("n_removed"),
        F.when(cut, F.col("cut_sha256")).otherwise(F.col("sha256")).alias("kept_sha256"),
    )
