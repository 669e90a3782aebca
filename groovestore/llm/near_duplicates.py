"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Texts are compared by their sets of five-word shingles; documents whose
Jaccard similarity is 0.8 or more belong together, and so do those that such
links connect. ProbMinHash finds the candidates: every shingle sends a Poisson
process of arrivals to random registers; each register keeps the shingle that
arrives first. A process stops as soon as it can no longer win a register. All
shingles have the same rate, however often a text repeats them, so registers
agree with the Jaccard similarity of the sets.

Registers are hashed in bands, and texts that share a band are candidates.
Within a bucket, all texts are first compared with its hub, the text that shares
most buckets with others. Texts of a bucket that then still lie in different
classes are compared with each other, but only where their overlap can suffice:
it is bounded by what each shares with the hub and by its shingles that occur
in other texts at all. The bounds are exact, so large groups of copies cost
little and no link is lost. Equal texts are one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.tables import read_table
from groovestore.llm.words import Words, mix, row_slices, split_words, window_hashes
from groovestore.operators.graph import connected_components
from groovestore.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the required similarity shares no band with a probability of about 2 in 100,000.
BANDS = 36
BAND_REGISTERS = 6
_BATCH = Iterator[pa.RecordBatch]


def text_key(text: str = "text") -> Column:
    """Sixteen bytes that stand for a text; null counts as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, times) of the distinct shingles of each row. A text of one to four words is one shingle."""
    size = np.diff(words.first)
    row = np.repeat(np.arange(len(size)), size)
    grams = window_hashes(words.hashes, SHINGLE_WORDS)
    whole = np.arange(len(grams)) + SHINGLE_WORDS <= words.first[row[: len(grams)] + 1]
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    tiny = [window_hashes(words.hashes[words.row(i)], int(size[i]))[0] for i in short]
    rows = np.r_[row[: len(grams)][whole], short]
    values = np.r_[grams[whole], np.array(tiny, np.uint64)]
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.flatnonzero(np.r_[True, (np.diff(rows) != 0) | (values[1:] != values[:-1])]) if len(rows) else np.empty(0, np.int64)
    return rows[new], values[new], np.diff(np.r_[new, len(rows)])


def registers(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The shingle that arrives first at each of `size` registers of each row; 0 for rows without shingles."""
    first = np.full(n_rows * size, np.inf)
    winner = np.zeros(n_rows * size, np.uint64)
    time, turn = np.zeros(len(row)), 0
    while len(row):
        turn += 1
        chance = mix(shingle + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log1p(-(chance >> np.uint64(11)).astype(float) * 2.0**-53) / weight
        at = row * size + (mix(chance) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = shingle[won]
        # Later arrivals of a shingle cannot win once every register has an earlier one.
        alive = time < first.reshape(n_rows, size).max(axis=1)[row]
        row, shingle, weight, time = row[alive], shingle[alive], weight[alive], time[alive]
    return winner.reshape(n_rows, size)


def _bands(texts: DataFrame) -> DataFrame:
    """(node, bands) of every text that has words."""

    def run(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(1)):
                row, value, _ = shingles(split_words(batch.column(1)[a:b]))
                found, index = np.unique(row, return_inverse=True)
                won = registers(index, value, np.ones(len(value)), len(found), BANDS * BAND_REGISTERS)
                keys = np.zeros((len(found), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_REGISTERS):
                    keys = mix(keys ^ won[:, k * BANDS : (k + 1) * BANDS])
                ends = pa.array(np.arange(len(found) + 1) * BANDS, pa.int32())
                bands = pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b].take(pa.array(found)), bands], ["node", "bands"])

    return texts.mapInArrow(run, "node binary, bands array<long>")


def _overlaps(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """`pairs` (a, b) with the shingles of each text and those they share: (a, b, size_a, size_b, both)."""

    def run(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for lo, hi in row_slices(batch.column(2)):
                part = batch.slice(lo, hi - lo)
                sides = []
                for column in (2, 3):
                    row, value, _ = shingles(split_words(part.column(column)))
                    sides.append((value, np.searchsorted(row, np.arange(hi - lo + 1))))
                (x, i), (y, j) = sides
                both = [len(np.intersect1d(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]], assume_unique=True)) for k in range(hi - lo)]
                counts = [pa.array(n, pa.int64()) for n in (np.diff(i), np.diff(j), both)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *counts], ["a", "b", "size_a", "size_b", "both"])

    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(run, "a binary, b binary, size_a long, size_b long, both long")


def _links(overlaps: DataFrame) -> DataFrame:
    return overlaps.where(F.col("both") >= SIMILARITY * (F.col("size_a") + F.col("size_b") - F.col("both"))).select("a", "b")


def _own_shingles(texts: DataFrame) -> DataFrame:
    """(node, own): how many shingles of each text no other one of `texts` has; texts without any are left out."""

    def run(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(1)):
                row, value, _ = shingles(split_words(batch.column(1)[a:b]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b].take(pa.array(row)), pa.array(value.view(np.int64))], ["node", "shingle"])

    found = texts.select("node", "text").mapInArrow(run, "node binary, shingle long")
    single = found.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    return single.groupBy("node").agg(F.count("*").alias("own"))


def _open_pairs(places: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket that lie in different classes and may be similar.

    `places` has bucket, node, class, size, own, and with_hub, the shingles shared with the bucket's hub. Two texts
    share at most the lesser of their parts in the hub and the lesser of their other parts that occur elsewhere.
    Each pair comes from the first bucket that both are in.
    """
    listed = places.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    x = places.withColumn("rest", F.col("size") - F.col("own") - F.col("with_hub")).join(listed, "node")
    a, b = x.alias("x"), x.alias("y")
    most = F.least("x.with_hub", "y.with_hub") + F.least("x.rest", "y.rest")
    # A hundredth of a shingle makes up for rounding.
    enough = (1 + SIMILARITY) * most + 0.01 >= SIMILARITY * (F.col("x.size") + F.col("y.size"))
    first = F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col("x.bucket")
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.class") < F.col("y.class"))
    return a.join(b, apart & enough & first).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(node, class_node) of every text that is a near duplicate of another; `node` is its `text_key`."""
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(text_key().alias("node"), "text")
    bands = stored(_bands(texts).dropDuplicates(["node"]), "bands").select("node", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(bands.join(shared, "bucket"), "buckets")
    wanted = stored(buckets.groupBy("node").agg(F.sum("n").alias("company")), "candidates")
    texts = stored(texts.join(wanted.hint("merge"), "node", "left_semi").dropDuplicates(["node"]), "texts")

    hubs = buckets.join(wanted, "node").groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("h")).select("bucket", F.col("h.node").alias("hub"))
    around = stored(buckets.select("bucket", "node").join(hubs, "bucket").where("node <> hub"), "around-hubs")
    compared = stored(_overlaps(around.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), texts), "compared")
    links = _links(compared)
    classes = connected_components(links, f"{work}/first")

    # All were compared with the hub, so a bucket is settled once its other texts are in one class.
    placed = around.join(classes, "node", "left").select("bucket", "node", "hub", F.coalesce("component_id", "node").alias("class"))
    split = placed.groupBy("bucket").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo <> hi").select("bucket")
    left = stored(placed.join(split, "bucket"), "unsettled")
    # Hubs count too: what a text shares with its hub is not its own.
    open_texts = left.select("node").unionByName(left.select(F.col("hub").alias("node"))).distinct()
    own = _own_shingles(texts.join(open_texts.hint("merge"), "node", "left_semi"))
    with_hub = compared.select(F.col("a").alias("node"), F.col("b").alias("hub"), F.col("size_a").alias("size"), F.col("both").alias("with_hub"))
    places = stored(left.join(with_hub, ["node", "hub"]).join(own, "node", "left").fillna(0, ["own"]).drop("hub"), "places")
    more = stored(_links(_overlaps(_open_pairs(places), texts)), "more-links")
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more), f"{work}/second")
    return classes.withColumnRenamed("component_id", "class_node")


def _classified(docs: DataFrame) -> DataFrame:
    """`docs` with __class, the key of the class of each text. Texts without words are classes by themselves."""
    classes = duplicate_classes(docs).select(F.col("node").alias("__node"), F.col("class_node").alias("__class_node"))
    return docs.withColumn("__node", text_key()).join(classes, "__node", "left").withColumn("__class", F.coalesce("__class_node", "__node"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each class: that with the smallest doc_id, then the smallest text key.

    Documents without words are all kept. Of rows equal in id and text one stays.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "kept-documents")
    place = F.struct("doc_id", "__node")
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    ids = _classified(docs.select("doc_id", "text")).where(~wordless)
    ids.groupBy("__class").agg(F.min(place).alias("k")).select(F.col("k.doc_id").alias("__id"), F.col("k.__node").alias("__key")).write.parquet(path)
    kept = spark.read.parquet(path)
    keyed = docs.where(~wordless).withColumn("__node", text_key())
    same = (keyed["__node"] == kept["__key"]) & keyed["doc_id"].eqNullSafe(kept["__id"])
    found = keyed.join(kept, same, "left_semi").dropDuplicates(["__node", "doc_id"]).select(docs.columns)
    return found.unionByName(docs.where(wordless))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document: the smallest id among its near duplicates, and how many there are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = new_work_dir(spark, "document-classes")
    _classified(docs).select("doc_id", "__class").write.parquet(path)
    placed = spark.read.parquet(path)
    classes = placed.groupBy("__class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(classes, "__class").select("doc_id", "class_id", "class_size")
