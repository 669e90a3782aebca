"""Token counts of a sentencepiece vocabulary, with huge documents split over tasks.

A long document is encoded in overlapping chunks. Where two chunks overlap,
both encodings have token boundaries; those before a space that follows
another character are stable, because no piece of the vocabulary holds a space
after another character, so text on one side cannot change tokens on the
other. The chunks are spliced at the first such boundary they share. Where an
overlap has none, the document is encoded again with a wider one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovestore.llm.tables import read_table
from groovestore.session import new_work_dir

DEFAULT_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
TOKEN_LIMIT = 4096

_STABLE = re.compile("(?<=[^ ▁])[ ▁]")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Pieces:
    """A sentencepiece model and, per id, whether its piece starts or ends with a space."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")
        self.opens = np.array([p.startswith("▁") for p in pieces])
        self.closes = np.array([p.endswith("▁") for p in pieces])

    def count(self, texts: list[str | None]) -> list[int]:
        out = []
        for i in range(0, len(texts), 200):
            out += map(len, self.model.encode([t or "" for t in texts[i : i + 200]], num_threads=1))
        return out

    def boundaries(self, text: str) -> tuple[int, list[int], list[int]]:
        """The number of tokens, the places of stable boundaries, and the tokens before each."""
        ids = np.array(self.model.encode(text, num_threads=1), np.int64)
        before = np.flatnonzero(self.opens[ids[1:]] & ~self.closes[ids[:-1]]) + 1
        places = [m.start() for m in _STABLE.finditer(text)]
        return (len(ids), places, before.tolist()) if len(places) == len(before) else (len(ids), [], [])


@lru_cache(maxsize=2)
def pieces(content: bytes) -> Pieces:
    return Pieces(content)


def _spliced(texts: DataFrame, content: bytes, chunk: int, overlap: int) -> DataFrame:
    """(digest, n_tokens) of long texts; n_tokens is null where two chunks share no stable boundary."""
    last = F.greatest(F.ceil((F.length("text") - overlap) / chunk) - 1, F.lit(0)).cast("int")
    parts = texts.select("digest", "text", F.explode(F.sequence(F.lit(0), last)).alias("i")).select(
        "digest", "i", F.expr(f"substring(text, i * {chunk} + 1, {chunk + overlap})").alias("part")
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for digest, i, part in zip(batch["digest"], batch["i"], batch["part"], strict=True):
                n, places, before = pieces(content).boundaries(part)
                known = list(zip(places, before, strict=True))
                head = [(i * chunk + p, b) for p, b in known if p < overlap]
                tail = [(i * chunk + p, b) for p, b in known if p >= chunk]
                rows.append((digest, i, n, *([x[k] for x in side] for side in (head, tail) for k in (0, 1))))
            yield pd.DataFrame(rows, columns=["digest", "i", "n", "head", "head_n", "tail", "tail_n"])

    schema = "digest string, i int, n long, head array<long>, head_n array<long>, tail array<long>, tail_n array<long>"
    # The chunks of one document are dealt out to all tasks; equal texts give equal rows, of which one stays.
    chunks = parts.repartition("digest", "i").mapInPandas(encode, schema).dropDuplicates(["digest", "i"])
    order = Window.partitionBy("digest").orderBy("i")
    return (
        chunks.withColumn("next", F.lead("head").over(order))
        .withColumn("cut", F.array_min(F.array_intersect("tail", "next")))
        .withColumn("from", F.lag("cut").over(order))
        .withColumn("last", F.lead("i").over(order).isNull())
        .select(
            "digest",
            (
                F.when(F.col("last"), F.col("n")).otherwise(F.expr("tail_n[array_position(tail, cut) - 1]"))
                - F.when(F.col("i") == 0, F.lit(0)).otherwise(F.expr("head_n[array_position(head, from) - 1]"))
            ).alias("n"),
        )
        .groupBy("digest")
        .agg(F.when(F.count("n") == F.count("*"), F.sum("n")).alias("n_tokens"))
    )


def with_token_counts(
    docs: DataFrame, model: str | None = None, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """`docs` with the number of tokens of each whole text in `n_tokens`; null counts as empty.

    Other columns pass through; one named `n_tokens` is replaced.
    """
    spark = docs.sparkSession
    with open(model or default_model(), "rb") as f:
        content = f.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(pieces(content).count(list(texts)), dtype="int64")

    is_long = F.coalesce(F.length("text") > chunk + overlap, F.lit(False))
    short = docs.where(~is_long).withColumn("n_tokens", count("text"))
    left = docs.where(is_long).select(F.sha2("text", 256).alias("digest"), "text")
    solved = []
    while True:
        path = new_work_dir(spark, "long-text-tokens")
        _spliced(left, content, chunk, overlap).write.parquet(path)
        result = spark.read.parquet(path)
        solved.append(result.where("n_tokens IS NOT NULL"))
        failed = result.where("n_tokens IS NULL").select("digest")
        if failed.isEmpty():
            break
        left, overlap = left.join(failed, "digest", "left_semi"), overlap * 8
    counts = solved[0]
    for more in solved[1:]:
        counts = counts.unionByName(more)
    counts = counts.select(F.col("digest").alias("__digest"), F.col("n_tokens").alias("__n_tokens"))
    long = docs.where(is_long).withColumn("__digest", F.sha2("text", 256)).join(counts, "__digest")
    return short.unionByName(long.withColumn("n_tokens", F.col("__n_tokens")).select(short.columns))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
