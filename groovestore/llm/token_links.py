"""How the tokens of two vocabularies line up on the same texts.

A byte-level vocabulary (A) and a sentencepiece one (B) cut the same bytes
differently. Two tokens are linked where their bytes overlap; places where both
vocabularies end a token cut a text into groups. Over a corpus, the number of
documents that link two ids tells how well they match, for example to carry
embeddings from one vocabulary to the other.

Corpora hold many copies, so each distinct text is encoded and aligned once and
counts as often as it occurs. All texts of a slice are aligned together with
numpy: laid end to end, the two encodings are two ways to cut the same bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from groovestore.llm.bpe import default_tokenizer, vocabulary
from groovestore.llm.shared_files import locate
from groovestore.llm.tables import read_table
from groovestore.llm.token_counts import default_model, pieces
from groovestore.llm.words import row_slices
from groovestore.session import new_work_dir

# An id pair is one number: the A id times this, plus the B id.
PAIR_BASE = 1 << 20
# Links that are counted or looked up at a time, and bytes of text that are aligned; a batch of long texts has many more.
SLICE_LINKS = 500_000
SLICE_BYTES = 1_000_000
_BATCH = Iterator[pa.RecordBatch]


def _link_slices(batches: _BATCH) -> _BATCH:
    """The batches, whose last column lists the links of a text, in parts of about SLICE_LINKS links."""
    for batch in batches:
        ends, at = np.cumsum(batch.column(batch.num_columns - 1).value_lengths().to_numpy()), 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_LINKS, "right")))
            yield batch.slice(at, to - at)
            at = to


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and where each row ends."""
    ends = np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter((i for row in rows for i in row), np.int64, int(ends[-1]) if len(ends) else 0), ends


def _bytes_at(parts: pa.Array, ids: np.ndarray, ends: np.ndarray) -> list[memoryview]:
    """For each row that ends at `ends`, the parts of its ids joined."""
    joined = parts.take(pa.array(ids))
    _, offsets, data = joined.buffers()
    at = np.frombuffer(offsets, np.int64)[np.r_[0, ends]].tolist()
    raw = memoryview(data if data is not None else b"").cast("B")
    return [raw[a:b] for a, b in zip(at, at[1:], strict=False)]


class Aligner:
    """Encodes texts with both vocabularies and links the tokens."""

    def __init__(self, tokenizer: bytes, model: bytes):
        self.a, self.b = vocabulary(tokenizer), pieces(model).model
        size = self.b.get_piece_size()
        b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
            else b"" if self.b.is_control(i) or self.b.is_unknown(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(size)
        ]
        self.a_length = np.array(list(map(len, self.a.token_bytes)), np.int64)
        self.b_length = np.array(list(map(len, b_bytes)), np.int64)
        self.b_bytes = pa.array(b_bytes, pa.large_binary())
        # How an id is written within a group and at its end: 1,2|3; for the A ids 1 and 2 beside the B id 3.
        written = [f"{i}{mark}" for i in range(self.a.size) for mark in ",|"] + [f"{i}{mark}" for i in range(size) for mark in ",;"]
        self.written = pa.array(written, pa.large_string())

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: counts of A tokens, B tokens, groups and links; SHA-256 of the groups; all id pairs, and where those of each text end.

        A text that the B tokens do not give back byte for byte has no tokens.
        """
        a, a_ends = _flat([self.a.merge(" " + t) for t in texts])
        b, b_ends = _flat(self.b.encode(texts, num_threads=1))
        given = _bytes_at(self.b_bytes, b, b_ends)
        valid = np.array([g == (" " + t).encode("utf-8", "replace") for g, t in zip(given, texts, strict=True)], bool)
        n_a, n_b = (np.diff(np.r_[0, ends]) for ends in (a_ends, b_ends))
        a, b = a[np.repeat(valid, n_a)], b[np.repeat(valid, n_b)]
        n_a, n_b = n_a * valid, n_b * valid

        end_a, end_b = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        total = int(end_a[-1]) if len(a) else 0
        cut_a, cut_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        cut_a[end_a], cut_b[end_b] = True, True
        # Between two neighbouring cuts lie bytes of one A and one B token: a link.
        cuts = np.flatnonzero(cut_a | cut_b)
        at_a, at_b, both = cut_a[cuts], cut_b[cuts], cut_a[cuts] & cut_b[cuts]
        pairs = a[np.cumsum(at_a) - at_a] * PAIR_BASE + b[np.cumsum(at_b) - at_b]
        text_end = np.r_[0, end_a][np.cumsum(n_a)]
        links = np.searchsorted(cuts, text_end, "right")
        groups = np.r_[0, np.cumsum(both)][links]

        # Tokens in the order of their groups, in each group first those of A.
        last_a, last_b = both[at_a], both[at_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.r_[0, np.flatnonzero(last_b) + 1]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + upto_b[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + upto_a[group_b]] = 2 * (self.a.size + b) + last_b
        written = _bytes_at(self.written, order, np.cumsum(n_a + n_b))
        digests = [hashlib.sha256(w[:-1]).hexdigest() if ok else "" for w, ok in zip(written, valid.tolist(), strict=True)]
        return np.array([n_a, n_b, np.diff(np.r_[0, groups]), np.diff(np.r_[0, links])]), digests, pairs, links


@lru_cache(maxsize=1)
def aligner(tokenizer: bytes, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


@lru_cache(maxsize=1)
def _pair_table(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted id pairs, their counts, and whether a count is the highest of its A id."""
    system, path = locate(folder)
    table = pq.read_table(path, filesystem=system)
    order = np.argsort(table["pair"].to_numpy())
    return tuple(table[c].to_numpy()[order] for c in ("pair", "n", "best"))


def _stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path), path


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(text, times): every text that is not empty, once. Copies are counted before the shuffle."""
    return docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("times"))


def aligned_texts(texts: DataFrame, tokenizer: bytes, model: bytes) -> DataFrame:
    """The measures of each text, which its SHA-256 names, and the id pairs of all its links in `pairs`."""
    names = ["text_sha256", "times", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]

    def run(batches: _BATCH) -> _BATCH:
        for batch in batches:
            for a, b in row_slices(batch.column(0), SLICE_BYTES):
                rows = batch.column(0)[a:b].to_pylist()
                counts, digests, pairs, ends = aligner(tokenizer, model).align(rows)
                named = [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in rows]
                links = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(pairs))
                yield pa.RecordBatch.from_arrays([pa.array(named), batch.column(1)[a:b], *map(pa.array, counts), pa.array(digests), links], names)

    schema = ", ".join(f"{n} {'array<long>' if n == 'pairs' else 'string' if 'sha256' in n else 'long'}" for n in names)
    return texts.select("text", "times").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): the id pairs that texts link, in how many documents, and whether no pair of the A id has more."""

    def count(batches: _BATCH) -> _BATCH:
        for batch in _link_slices(batches):
            times, links = batch.column(0).to_numpy(), batch.column(1)
            text = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
            pairs, place = np.unique(links.flatten().to_numpy(), return_inverse=True)
            # A document counts once for a pair, however often it links it.
            once = np.unique(text << 32 | place)
            n = np.bincount(once & 0xFFFFFFFF, times[once >> 32], len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counted = aligned.select("times", "pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    of_a = Window.partitionBy(F.floor(F.col("pair") / PAIR_BASE))
    return counted.withColumn("best", F.col("n") == F.max("n").over(of_a))


def link_sums(aligned: DataFrame, pair_folder: str) -> DataFrame:
    """(text_sha256, n_best, count_sum) over the links of each text. `pair_folder` holds what `pair_counts` gave.

    The vocabularies bound the number of pairs, so every task reads them all.
    """

    def look_up(batches: _BATCH) -> _BATCH:
        for batch in _link_slices(batches):
            pair, n, best = _pair_table(pair_folder)
            links = batch.column(1)
            ends = np.cumsum(links.value_lengths().to_numpy())
            at = np.searchsorted(pair, links.flatten().to_numpy())
            sums = [np.diff(np.r_[0, np.r_[0, np.cumsum(v[at], dtype=np.int64)][ends]]) for v in (best, n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["text_sha256", "n_best", "count_sum"])

    return aligned.select("text_sha256", "pairs").mapInArrow(look_up, "text_sha256 string, n_best long, count_sum long")


def with_token_links(docs: DataFrame, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """(doc_id, measures) for every row of `docs`; texts that are null, empty or not kept by a vocabulary have zeros and ''."""
    with open(tokenizer or default_tokenizer(), "rb") as f, open(model or default_model(), "rb") as g:
        files = f.read(), g.read()
    aligned, _ = _stored(aligned_texts(distinct_texts(docs), *files), "aligned-texts")
    _, pairs = _stored(pair_counts(aligned), "linked-ids")
    measures = aligned.drop("pairs", "times").join(link_sums(aligned, pairs), "text_sha256")
    named = docs.select("doc_id", F.when(F.length("text") > 0, F.sha2("text", 256)).alias("text_sha256"))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return named.join(measures, "text_sha256", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the two vocabularies line up on every document."""
    return with_token_links(read_table(spark, folder, "documents").select("doc_id", "text"))
