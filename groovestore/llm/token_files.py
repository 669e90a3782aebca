"""Token ids in compact binary files.

Ids are replaced by their frequency rank in the corpus, so common tokens take
one byte. Each rank is stored in one to four bytes; how many is kept apart, in
control bytes that each describe four ranks. A reader looks the control bytes
up in a table, which gives every rank's place without a loop.

A file holds some million ids of consecutive documents:

    int64        number of documents n, number of ids m
    n x uint8    whether the document id is present
    n x int64    document ids (0 where absent)
    n x int64    ids per document
    ceil(m/4)    control bytes
    rest         ranks, little-endian, without their leading zero bytes

Files are named so that their order is that of the documents. `ranks.bin`
lists the token ids in rank order as 32-bit integers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from groovestore.llm.bpe import Codec, encode_texts, vocabulary
from groovestore.llm.shared_files import write_file
from groovestore.llm.tables import read_table
from groovestore.llm.words import row_slices
from groovestore.session import new_work_dir

FILE_IDS = 4_000_000
END_OF_DOCUMENT = 0

# Bytes taken by each of the four ranks that a control byte describes.
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> bytes:
    """Control bytes and then the bytes of `values`, which must fit 32 bits."""
    v = np.ascontiguousarray(values, "<u4")
    extra = (v > 0xFF).astype(np.uint8) + (v > 0xFFFF) + (v > 0xFFFFFF)
    control = np.zeros(-(-len(v) // 4) * 4, np.uint8)
    control[: len(v)] = extra
    control = control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    data = v.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes() + data.tobytes()


def unpack(content: bytes | memoryview, n: int) -> np.ndarray:
    """The `n` values that `pack` wrote."""
    raw = np.frombuffer(content, np.uint8)
    head = -(-n // 4)
    width = _WIDTHS[raw[:head]].ravel()[:n]
    at = head + np.cumsum(width) - width
    out = raw[at].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(width > k)
        out[more] |= raw[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def encode_packed(docs: DataFrame, codec: Codec) -> DataFrame:
    """(doc_id, n, packed, times): the token ids of every text and the end of the document.

    `packed` has the ids in the narrowest integers that hold the vocabulary. `times` tells how often
    each id occurs in a batch of documents; it stands at the first of them and is null at the others.
    """
    content = codec.content

    def encode(text: str, kind: np.dtype) -> np.ndarray:
        vocab = vocabulary(content)
        # Each text is read once here, so merging it whole takes less time than looking up its words.
        ids = encode_texts([text], vocab)[0] if vocab.split_special.search(text) else vocab.merge(text)
        return np.array([*ids, END_OF_DOCUMENT], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = vocabulary(content).size
        kind = np.min_scalar_type(size - 1).newbyteorder("<")
        for batch in batches:
            sizes, packed, times = [], [], np.zeros(size, np.int64)
            for a, b in row_slices(batch.column(1)):
                rows = [encode(t.as_py() or "", kind) for t in batch.column(1)[a:b]]
                times += np.bincount(np.concatenate(rows), minlength=size)
                sizes += map(len, rows)
                packed += [r.tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(packed, pa.binary()),
                    pa.array([times if i == 0 else None for i in range(len(sizes))], pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "packed", "times"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, packed binary, times array<long>")


def token_counts(packed: DataFrame, size: int) -> np.ndarray:
    """How often each id below `size` occurs."""
    rows = packed.select(F.posexplode("times").alias("id", "times")).where("times > 0").groupBy("id").agg(F.sum("times").alias("times")).collect()
    out = np.zeros(size, np.int64)
    for r in rows:
        out[r["id"]] = r["times"]
    return out


def write_token_files(packed: DataFrame, vocabulary_size: int, folder: str) -> DataFrame:
    """Write the rows of `encode_packed` in ascending doc_id order; returns (file, n_ids), one row per file.

    Documents without an id come first; those that share one are ordered by
    length and content. A task that runs again writes the same files again.
    """
    order = np.argsort(-token_counts(packed, vocabulary_size), kind="stable").astype("<i4")
    rank = np.empty(vocabulary_size, np.uint32)
    rank[order] = np.arange(vocabulary_size)
    write_file(f"{folder}/ranks.bin", order.tobytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, docs, part, names, sizes = [], [], TaskContext.get().partitionId(), [], []

        def flush() -> None:
            known = np.array([d is not None for d in docs], np.uint8)
            lengths = np.array([len(i) for i in ids], "<i8")
            values = np.concatenate(ids)
            head = np.array([len(docs), len(values)], "<i8").tobytes() + known.tobytes()
            body = np.array([d or 0 for d in docs], "<i8").tobytes() + lengths.tobytes() + pack(values)
            names.append(f"{part:08d}-{len(names):06d}.tok")
            sizes.append(len(values))
            write_file(f"{folder}/{names[-1]}", head + body)
            ids.clear()
            docs.clear()

        held = 0
        for batch in batches:
            for doc, n, row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                ids.append(rank[np.frombuffer(row, f"<u{len(row) // n}")])
                docs.append(doc)
                held += n
                if held >= FILE_IDS:
                    flush()
                    held = 0
        if docs:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["file", "n_ids"])

    ranged = packed.select("doc_id", "n", "packed").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n", "packed")
    manifest = new_work_dir(packed.sparkSession, "token-file-list")
    ranged.mapInArrow(write, "file string, n_ids long").write.parquet(manifest)
    return packed.sparkSession.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, doc_id, start, ids) of every document in the files; `start` counts the ids before it in its file."""
    order = np.frombuffer(spark.read.format("binaryFile").load(f"{folder}/ranks.bin").first()["content"], "<i4")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = memoryview(content.as_buffer())
                n, m = np.frombuffer(raw, "<i8", 2).tolist()
                known = np.frombuffer(raw, np.uint8, n, 16)
                doc = np.frombuffer(raw, "<i8", n, 16 + n)
                length = np.frombuffer(raw, "<i8", n, 16 + 9 * n)
                ids = order[unpack(raw[16 + 17 * n :], m)]
                stop = np.r_[0, np.cumsum(length)]
                for a in range(0, n, 1000):
                    b = min(a + 1000, n)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path.rpartition("/")[2]] * (b - a)),
                            pa.array(doc[a:b], mask=known[a:b] == 0),
                            pa.array(stop[a:b]),
                            pa.ListArray.from_arrays(pa.array(stop[a : b + 1] - stop[a], pa.int32()), pa.array(ids[stop[a] : stop[b]])),
                        ],
                        ["file", "doc_id", "start", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder).select("path", "content")
    return files.mapInArrow(read, "file string, doc_id long, start long, ids array<int>")


@F.pandas_udf(LongType())
def crc32_of_ids(ids: pd.Series) -> pd.Series:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda row: zlib.crc32(np.asarray(row, "<u4").tobytes()))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to files, read them back and give each document's place, size and checksum."""
    codec = Codec()
    staged = new_work_dir(spark, "packed-tokens")
    encode_packed(read_table(spark, folder, "documents"), codec).write.option("compression", "zstd").parquet(staged)
    files = new_work_dir(spark, "token-files")
    written = write_token_files(spark.read.parquet(staged), vocabulary(codec.content).size, files)
    # One row per file of millions of ids, so a single ordered window is small.
    before = written.select("file", (F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")).alias("before"))
    read = read_token_files(spark, files).select("file", "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), crc32_of_ids("ids").alias("ids_crc32"))
    return read.join(before, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
