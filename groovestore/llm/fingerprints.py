"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every shingle of five words is hashed once. The top bits of the hash choose a
bin, and each bin keeps its smallest hash. An empty bin copies a filled one
that hashing chooses for it, so equal sets of filled bins are completed alike
(optimal densification). Only the lowest eight bits of each bin are stored;
the share of bins that agree by chance is taken out of the likeness.

Everything here is made of DataFrame functions. Sorting the hashes together
with one marker per bin puts the smallest of each bin first, which fills all
bins in order without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovestore.llm.tables import read_table
from groovestore.session import new_work_dir

BIN_BITS = 8
BINS = 1 << BIN_BITS
_SHIFT = 63 - BIN_BITS
_BELOW = (1 << _SHIFT) - 1
# Documents whose ids agree but for the last three digits are brought together to find each one's neighbour.
NEIGHBOURS = 1000
_NO_ID = -(2**62)


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_BELOW)) == _BELOW


def with_fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """`df` with the low bits of all bins of column `text` in `into` (array<int>), null for texts without words.

    A text of one to four words is one shingle. The steps are columns of their
    own, so that each is computed once per row.
    """
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    df = df.withColumn("__plain", plain).withColumn("__w", F.transform(F.split("__plain", " "), lambda w: F.xxhash64(w)))
    w = F.col("__w")
    grams = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 4, F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, 5)))
    )
    grams = F.when(F.size(w) >= 5, grams).otherwise(F.array(F.xxhash64("__plain")))
    bins = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), _SHIFT) + F.lit(_BELOW))
    df = df.withColumn(
        "__sorted", F.sort_array(F.concat(F.transform(grams, lambda h: h.bitwiseAND(F.lit(2**63 - 1))), bins))
    )
    s = F.col("__sorted")
    # The first value of each bin: the smallest hash, or the marker where there is none.
    first = F.filter(s, lambda x, i: (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(s, i - 1), _SHIFT)))
    df = df.withColumn("__bins", first).withColumn("__filled", F.filter("__bins", lambda x: ~_is_empty(x)))
    b = F.col("__bins")

    def attempt(found: Column, turn: Column) -> Column:
        def other(i: Column) -> Column:
            return F.get(b, F.pmod(F.xxhash64(i, turn), F.lit(BINS)).cast("int"))

        return F.transform(found, lambda x, i: F.when(_is_empty(x), F.coalesce(other(i), x)).otherwise(x))

    df = df.withColumn("__tried", F.aggregate(F.sequence(F.lit(1), F.lit(6)), b, attempt))
    filled = F.col("__filled")

    def complete(x: Column, i: Column) -> Column:
        # Where few bins are filled, the one with the smallest hash for this bin ends the search.
        nearest = F.array_min(F.transform(filled, lambda v: F.struct(F.xxhash64(i, F.shiftright(v, _SHIFT)).alias("h"), v.alias("v"))))
        return F.when(_is_empty(x), nearest["v"]).otherwise(x).bitwiseAND(F.lit(255)).cast("int")

    done = F.when(F.col("__plain") != "", F.transform("__tried", complete))
    return df.withColumn(into, done).drop("__plain", "__w", "__sorted", "__bins", "__filled", "__tried")


def packed(bins: str) -> Column:
    """The fingerprint as text, two hexadecimal digits per bin; empty for texts without words."""
    return F.coalesce(F.lower(F.array_join(F.transform(bins, lambda x: F.lpad(F.hex(x), 2, "0")), "")), F.lit(""))


def likeness(a: str, b: str) -> Column:
    """The estimated Jaccard similarity; two texts without words are alike, one without is like no other."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / BINS
    chance = 1 / 256
    estimate = F.greatest((same - chance) / (1 - chance), F.lit(0.0))
    return F.when(F.col(a).isNull() | F.col(b).isNull(), (F.col(a).isNull() & F.col(b).isNull()).cast("double")).otherwise(estimate)


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, bins, next_text, next_bins): every document with its neighbour in descending doc_id order.

    The last document's neighbour is the first. Null ids come last; rows that
    share an id are ordered by their texts' hashes. Null texts count as empty.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    rows = docs.select("doc_id", key.alias("id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("group", F.floor(F.col("id") / NEIGHBOURS))
    # The last document of a group continues with the first of the next group, which joins it as a guest.
    order = Window.orderBy(F.desc("head"))
    heads = rows.groupBy("group").agg(F.max("id").alias("head"))
    path = new_work_dir(spark, "group-heads")
    top = F.max("head").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    heads.select("group", F.coalesce(F.lead("head").over(order), top).alias("id")).write.parquet(path)
    guests = rows.drop("group").join(spark.read.parquet(path), "id").withColumn("guest", F.lit(True))
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests).repartition("group")
    near = Window.partitionBy("group").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    return (
        with_fingerprint(both, "text", "bins")
        .withColumn("next_text", F.lead("text").over(near))
        .withColumn("next_bins", F.lead("bins").over(near))
        .where(~F.col("guest"))
        .select("doc_id", "text", "bins", "next_text", "next_bins")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last third is the start of the next document."""
    rows = with_next_text(read_table(spark, folder, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.expr("left(text, int(n_chars) - int(floor(n_chars / 3)))"), F.left("next_text", third))
    rows = with_fingerprint(rows.withColumn("edited", edited).drop("next_text", "text"), "edited", "edited_bins")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        packed("bins").alias("fingerprint"),
        packed("edited_bins").alias("edited_fingerprint"),
        likeness("bins", "edited_bins").alias("near_edited"),
        likeness("bins", "next_bins").alias("near_next"),
    )
