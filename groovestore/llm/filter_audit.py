"""What each text filter removes, alone and in every order with the others.

The words of the corpus form a sparse matrix with a row per text and a column
per word. It is built in shards, each in compressed row form. Columns carry
64-bit codes of their words, so shards number words alike without a table that
all of them would have to read; `word_codes` lists the codes. The row sums and
the nonzero counts of the matrix decide the filters on length and variety.

Five filters mark a text as failing:

    A  under 200 words
    B  fewer different words than half of all words
    C  more than 2 in 100 characters are capital letters A to Z
    D  one of # $ % & * | occurs
    E  the same text occurs under a smaller doc_id

Orders of filters are not run one by one. Texts are counted by the set of
filters they fail, and these few counts give every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovestore.llm.tables import read_table
from groovestore.llm.words import row_slices

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_VARIETY_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"
NOTHING = "0000000000000000000000000000000000000000000000000000000000000000"

_IS_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_IS_MARK = np.isin(np.arange(256), list(MARKS))
_OPENS_CHARACTER = np.arange(256) & 0xC0 != 0x80


def term_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The matrix of a column of texts: start of each row, and column and count of each nonzero entry; the words of the columns."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words = pc.list_flatten(split).dictionary_encode()
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
    row = np.repeat(np.arange(len(texts)), np.diff(np.r_[0, ends]))
    column = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # White space at the ends of a text leaves empty words.
    empty = words.dictionary.index(pa.scalar("", words.dictionary.type)).as_py()
    entries = np.sort((row << 32 | column)[column != empty])
    first = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]][: len(entries)])
    found = entries[first]
    start = np.searchsorted(found >> 32, np.arange(len(texts) + 1))
    return start, found & 0xFFFFFFFF, np.diff(np.r_[first, len(entries)]), words.dictionary


def _per_row(flags: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
    """How many bytes of each text every table in `flags` marks."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edge = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[edge[0] : edge[-1]] if data is not None else np.empty(0, np.uint8)
    out = []
    for flag in flags:
        places = np.flatnonzero(flag[raw])
        out.append(np.diff(np.searchsorted(places, edge - edge[0])))
    return out


def term_matrix(docs: DataFrame) -> DataFrame:
    """Shards of the document-term matrix of `docs`, each with the rows of some megabytes of text.

    Columns: `rows`, the other columns of `docs` with the measures of each
    text; `start`, `codes` and `counts`, the shard in compressed row form. A
    null text counts as empty. A shard has one column per distinct word, so its
    nonzero counts are exact even if two words had the same code.
    """
    others = [c for c in docs.columns if c != "text"]
    measures = ["n_words", "n_distinct", "n_chars", "n_capitals", "n_marks"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pc.fill_null(batch.column(len(others)), "")
            for a, b in row_slices(whole):
                texts = whole[a:b]
                start, column, count, words = term_rows(texts)
                total = np.diff(np.r_[0, np.cumsum(count)][start])
                codes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.cast(pa.large_binary()).to_pylist()], np.uint64).view(np.int64)
                values = [total, np.diff(start), *_per_row([_OPENS_CHARACTER, _IS_CAPITAL, _IS_MARK], texts)]
                rows = pa.StructArray.from_arrays(
                    [c.slice(a, b - a) for c in batch.columns[: len(others)]] + [pa.array(v, pa.int64()) for v in values], others + measures
                )
                shard = [rows, pa.array(start, pa.int64()), pa.array(codes[column]), pa.array(count, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in shard], ["rows", "start", "codes", "counts"]
                )

    kept = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    schema = f"rows array<struct<{kept}, {', '.join(f'{m}: long' for m in measures)}>>, start array<long>, codes array<long>, counts array<long>"
    return docs.select(*others, "text").mapInArrow(build, schema)


def word_codes(docs: DataFrame) -> DataFrame:
    """(word, code): every word of the texts, once, and what stands for it in the matrix."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column(0)):
                found = [w for w in term_rows(pc.fill_null(batch.column(0)[a:b], ""))[3].to_pylist() if w]
                codes = np.array([xxhash.xxh3_64_intdigest(w) for w in found], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(codes)], ["word", "code"])

    return docs.select("text").mapInArrow(words, "word string, code long").distinct()


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic, n): texts by source, the filters they fail as a bit set, and their labels.

    `docs` has doc_id, text and source; null sources are one part named by the empty string.
    """
    # A text is known by its digest from here on; all empty ones share a digest of their own.
    digest = F.when(F.length("text") > 0, F.sha2("text", 256)).otherwise(NOTHING)
    rows = term_matrix(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), digest.alias("digest"), "text"))
    fails = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_VARIETY_PERCENT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > MAX_CAPITALS_PERCENT * F.col("n_chars"),
        "D": F.col("n_marks") > 0,
    }
    bits = sum((F.when(c, 1 << FILTERS.index(f)).otherwise(0) for f, c in fails.items()), F.lit(0))
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    measured = rows.select(F.inline("rows")).select("doc_id", "part", "digest", bits.alias("failed"))
    kind = ["part", "digest", "failed", "good", "toxic"]
    marked = measured.join(judged, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # Rows that share a doc_id and a text are counted together, so that none of them counts as a later copy of another.
    same = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("times"))
    copies = same.groupBy(*kind).agg(F.sum("times").alias("n"), F.min(F.struct("doc_id", "times")).alias("first"))
    # At most one row per source and label stands for a text here, however many copies it has.
    origin = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id").eqNullSafe(origin), F.col("first.times")).otherwise(0)
    split = copies.select(*kind, "n", originals.alias("originals")).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("failed"), F.col("originals").alias("n")),
            F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    return split.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def audit(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters does to each part, from `failure_counts`."""
    steps: dict[tuple[int, int], list[tuple[str, int]]] = {}
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[f] for f in order)
        for i, f in enumerate(order):
            steps.setdefault((sum(1 << g for g in order[:i]), 1 << f), []).append((name, i + 1))
    # A step depends only on its filter and on the set of filters before it, of which there are 80.
    places = counts.sparkSession.createDataFrame(
        [(before, bit, name, step) for (before, bit), at in steps.items() for name, step in at],
        "before int, filter int, filter_order string, step int",
    )
    pairs = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(bit).alias("filter")) for before, bit in steps])
    fails = F.col("failed").bitwiseAND(F.col("filter")) > 0
    passed = F.col("failed").bitwiseAND(F.col("before")) == 0
    n_orders = len(list(permutations(FILTERS)))

    def total(condition, value=F.col("n")):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")

    per_step = counts.select("*", F.inline(pairs)).groupBy("part", "before", "filter").agg(
        total(passed & ~fails).alias("kept"),
        total(passed & fails).alias("removed"),
        total(~passed & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(passed & fails & F.col("good")).alias("good_lost"),
        total(passed & fails & F.col("toxic")).alias("toxic_lost"),
        # Of the filters that a text fails, each comes first in the same number of orders.
        total(fails, F.col("n") * F.expr(f"{n_orders} div bit_count(failed)")).alias("shapley"),
    )
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return per_step.join(F.broadcast(places), ["before", "filter"]).select("part", "filter_order", "step", *columns)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit(failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
