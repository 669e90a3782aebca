"""Removal of lines that many documents share, such as menus and notices.

Lines are compared by a key: without white space at the ends and with A to Z in
lower case. A long key that enough documents hold is boilerplate; only the
document with the largest id keeps its lines.

Most lines occur once, and none of those should be moved. Every line sends a
64-bit hash to one of many small pairs of Bloom filters: the first remembers
hashes seen once, the second those seen again. Lines that the second filters
know are suspects. Only suspects are shuffled, to be counted exactly by the
SHA-256 of their keys, so a false alarm of a filter changes nothing.

Documents are known by (doc_id, hash of the text). Rows that share a doc_id
count as one document; a null id is the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.shared_files import locate, write_file
from groovestore.llm.tables import read_table
from groovestore.llm.words import mix, row_slices
from groovestore.session import new_work_dir

MIN_DOCUMENTS = 5
MIN_KEY_CHARS = 40
# A filter pair has 2^20 bits each and takes about 100,000 lines, which gives 1 false alarm in 80 lines.
BLOCK_BITS = 1 << 20
BLOCK_LINES = 100_000
PROBES = 4
# Up to this many filters are kept in memory by a task, 512 MB; a larger corpus gets more false alarms, not more filters.
MAX_BLOCKS = 4096
SALTS = 16
_NO_ID = -(2**63)
_SPACE = b" \t\n\x0b\x0c\r"
_BATCH = Iterator[pa.RecordBatch]


def long_keys(text: str | None, min_chars: int = MIN_KEY_CHARS) -> dict[bytes, list[int]]:
    """The keys of at least `min_chars` characters of a text, with the numbers of their lines."""
    out: dict[bytes, list[int]] = {}
    for i, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(_SPACE).lower()
            # A character takes up to four bytes.
            if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                out.setdefault(key, []).append(i)
    return out


def _places(hashes: np.ndarray) -> np.ndarray:
    """The bits that stand for each hash in its filter."""
    low, step = hashes & np.uint64(0xFFFFFFFF), mix(hashes) | np.uint64(1)
    return ((low + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(BLOCK_BITS)).astype(np.int64)


def _blocks(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


class SeenTwice:
    """Two Bloom filters: what `add` is given for the second time goes to the one that `bits` returns."""

    def __init__(self):
        self.once, self.twice = np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)

    def add(self, hashes: np.ndarray) -> None:
        """`hashes` are distinct."""
        at = _places(hashes)
        known = self.once[at].all(axis=0)
        self.twice[at[:, known]] = True
        self.once[at[:, ~known]] = True

    def bits(self) -> bytes:
        return np.packbits(self.twice).tobytes()


def _seen_again(texts: DataFrame, n_blocks: int, min_chars: int) -> str:
    """Write the filters of the hashes that come from more than one slice of `texts` (id, digest, text); returns their folder."""
    folder = new_work_dir(texts.sparkSession, "line-filters")

    def send(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(0)):
                # Two documents of a slice may share a line, so each sends its own hashes.
                found = [np.array([xxhash.xxh3_64_intdigest(k) for k in long_keys(t, min_chars)], np.uint64) for t in batch.column(0)[a:b].to_pylist()]
                hashes, times = np.unique(np.concatenate(found), return_counts=True)
                hashes = np.concatenate([hashes, hashes[times > 1]])
                block = _blocks(hashes, n_blocks)
                order = np.argsort(block, kind="stable")
                first = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0][: len(order)])
                parts = np.split(hashes[order], first[1:]) if len(order) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[order][first], pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "hashes"]
                )

    def gather(batches: _BATCH) -> _BATCH:
        block, seen = None, None
        for batch in batches:
            for b, hashes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if b != block:
                    if seen:
                        write_file(f"{folder}/{block}", seen.bits())
                    block, seen = b, SeenTwice()
                # A slice names hashes it holds twice at the end again.
                values = np.frombuffer(hashes, np.uint64)
                again = len(values) - len(np.unique(values))
                seen.add(values[: len(values) - again])
                seen.add(values[len(values) - again :])
        if seen:
            write_file(f"{folder}/{block}", seen.bits())
        yield pa.RecordBatch.from_arrays([pa.array([], pa.int32())], ["block"])

    hashes = texts.select("text").mapInArrow(send, "block int, hashes binary")
    hashes.repartition("block").sortWithinPartitions("block").mapInArrow(gather, "block int").count()
    return folder


@lru_cache(maxsize=MAX_BLOCKS)
def _filter(folder: str, block: int) -> np.ndarray:
    system, path = locate(f"{folder}/{block}")
    with system.open_input_file(path) as f:
        return np.frombuffer(f.read(), np.uint8)


def _suspected(hashes: np.ndarray, folder: str, n_blocks: int) -> np.ndarray:
    """Which hashes the filters know as seen again."""
    out, block, at = np.zeros(len(hashes), bool), _blocks(hashes, n_blocks), _places(hashes)
    order = np.argsort(block, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
        bits, place = _filter(folder, int(block[part[0]])), at[:, part]
        out[part] = (bits[place >> 3] >> (7 - (place & 7)) & 1).all(axis=0)
    return out


def _suspects(texts: DataFrame, folder: str, n_blocks: int, min_chars: int) -> DataFrame:
    """(id, digest, key, lines): the lines of each document that the filters suspect."""

    def find(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(2)):
                keys = [(i, k, lines) for i in range(a, b) for k, lines in long_keys(batch.column(2)[i].as_py(), min_chars).items()]
                kept = np.flatnonzero(_suspected(np.array([xxhash.xxh3_64_intdigest(k) for _, k, _ in keys], np.uint64), folder, n_blocks))
                rows = [keys[i] for i in kept.tolist()]
                place = pa.array([r[0] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(place), batch.column(1).take(place),
                        pa.array([hashlib.sha256(r[1]).digest() for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.list_(pa.int32())),
                    ],
                    ["id", "digest", "key", "lines"],
                )

    return texts.mapInArrow(find, "id long, digest long, key binary, lines array<int>")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """(id, digest, dropped): the numbers of the lines that each document loses; documents that lose none are absent."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("digest"), "text")
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    n_lines = texts.agg(F.coalesce(F.sum(F.when(F.length("text") >= min_chars, breaks + 1)), F.lit(0))).first()[0]
    n_blocks = min(MAX_BLOCKS, n_lines // BLOCK_LINES + 1)
    filters = _seen_again(texts, n_blocks, min_chars)
    suspects = _stored(_suspects(texts, filters, n_blocks, min_chars), "suspected-lines")
    keepers = suspects.groupBy("key").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_documents)
    # A line may stand in a third of all documents; its rows are dealt out to several tasks.
    salted = keepers.select("key", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    lost = suspects.withColumn("salt", F.pmod("digest", F.lit(SALTS)).cast("int")).join(salted, ["key", "salt"]).where("id < keeper")
    # Rows equal in id and text list the same lines.
    return lost.groupBy("id", "digest").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("dropped"))


def without_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS, counts: tuple[str, str] | None = None
) -> DataFrame:
    """`docs` without the lines that at least `min_documents` documents share; null texts become empty.

    With `counts`, two columns of these names are added: the lines of each text, and how many of them are dropped.
    """
    lost = _stored(frequent_lines(docs, min_documents, min_chars), "dropped-lines").select(
        F.col("id").alias("__id"), F.col("digest").alias("__digest"), F.col("dropped").alias("__dropped")
    )
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)) == F.col("__id")) & (F.xxhash64("text") == F.col("__digest"))
    marked = docs.join(lost, same, "left").select(docs.columns + ["__dropped"])
    at = docs.columns.index("text")

    def cut(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(at)):
                part = batch.slice(a, b - a)
                kept, total, gone = [], [], []
                for text, dropped in zip(part.column(at).to_pylist(), part.column(part.num_columns - 1).to_pylist(), strict=True):
                    text, away = text or "", set(dropped or ())
                    kept.append("\n".join([x for i, x in enumerate(text.split("\n")) if i not in away]) if away else text)
                    total.append(text.count("\n") + 1)
                    gone.append(len(away))
                columns = part.columns[:-1]
                columns[at] = pa.array(kept, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(gone, pa.int64())], names)

    names = [*docs.columns, *(counts or ("__n_lines", "__n_dropped"))]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{n}` long" for n in names[-2:]])
    return marked.mapInArrow(cut, schema).select(names if counts else docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them many documents share, and a digest of what is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_frequent_lines(docs, counts=("n_lines", "n_dropped")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
