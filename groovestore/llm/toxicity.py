"""Toxicity by compression distance between two zstandard dictionaries.

Text compresses better against a dictionary that holds its phrases. The ordinary
dictionary is trained on ordinary text. The toxic one holds the same and, in
front, the word parts that toxic text repeats far more often than ordinary text.
A document is cut into windows of a few words; the bytes that a window saves
under the toxic dictionary are its evidence. Calibrated thresholds on how many
windows save how much, combined by logistic regression, give a probability per
document.

Only the text is scored. Case and ASCII punctuation are ignored, so decorated
spellings count as the plain ones. The first letters of every word are written as
capitals, so that the beginning of a word never matches the middle of another.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.tables import read_table

WINDOW_WORDS = 6
STEM = 4
GRAM = 5
# Letters kept after the telling part of a word, which make its match longer.
TAIL = 3
ORDINARY_BYTES = 16384
TOXIC_BYTES = 512
# Telling byte runs occur in this share of toxic texts at least, and this many times as often as in ordinary ones.
TOXIC_SHARE = 0.03
TOXIC_RATIO = 6.0
# Fitting uses at most this many labelled rows of each class. The sample is
# taken in hash order, so it is the same in every run.
SAMPLE_TOXIC = 1600
SAMPLE_ORDINARY = 4000

_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _words(text: str | None) -> list[bytes]:
    plain = (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).decode("utf-8", "replace")
    return [(w[:STEM].upper() + w[STEM:]).encode() for w in plain.split()]


def _windows(words: list[bytes]) -> list[bytes]:
    return [b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _grams(run: bytes) -> list[bytes]:
    return [run[i : i + GRAM] for i in range(len(run) - GRAM + 1)]


def _train(samples: list[bytes], size: int) -> bytes:
    """The phrases of a dictionary trained by zstandard, or the text itself where it is too short to train on."""
    try:
        trained = zstd.train_dictionary(size + 512, samples, k=64, d=6).as_bytes()
    except zstd.ZstdError:
        trained = b"".join(samples)
    return trained[-size:].rjust(size)


@dataclass(frozen=True)
class _Counts:
    """How many texts there are, which words they hold, and how many of them hold each gram of a word."""

    texts: int
    words: frozenset[bytes]
    grams: Counter[bytes]

    @classmethod
    def of(cls, texts: list[str]) -> _Counts:
        grams: Counter[bytes] = Counter()
        known: dict[bytes, list[bytes]] = {}
        for text in texts:
            words = set(_words(text))
            for w in words:
                if w not in known:
                    known[w] = _grams(b" %b " % w)
            grams.update(set().union(*(known[w] for w in words)))
        return cls(len(texts), frozenset(known), grams)

    def __add__(self, other: _Counts) -> _Counts:
        return _Counts(self.texts + other.texts, self.words | other.words, self.grams + other.grams)


def _telling(toxic: _Counts, ordinary: _Counts) -> bytes:
    """The word parts that tell toxic from ordinary texts.

    Parts are chosen greedily by the texts that their uncovered grams occur in;
    the best stand last, where references to them are cheapest.
    """
    scale = toxic.texts / ordinary.texts
    least = max(3, TOXIC_SHARE * toxic.texts)
    usual = ordinary.grams
    left = {g: n - usual[g] * scale for g, n in toxic.grams.items() if n >= least and n > TOXIC_RATIO * (usual[g] * scale + 0.5)}
    parts = set()
    for word in toxic.words:
        word = b" %b " % word
        found = [i for i, g in enumerate(_grams(word)) if g in left]
        if found:
            parts.add(word[found[0] : found[-1] + GRAM + TAIL])

    def gain(part: bytes) -> float:
        return sum(left.get(g, 0) for g in _grams(part))

    heap = [(-gain(p), -len(p), p) for p in parts]
    heapq.heapify(heap)
    chosen: list[bytes] = []
    total = 0
    while heap and total < TOXIC_BYTES:
        _, _, part = heapq.heappop(heap)
        worth = gain(part)
        if heap and worth < -heap[0][0]:
            heapq.heappush(heap, (-worth, -len(part), part))
            continue
        if worth <= 0:
            break
        chosen.append(part)
        total += len(part)
        for g in _grams(part):
            left.pop(g, None)
    return b"".join(reversed(chosen))


def _compressor(content: bytes) -> zstd.ZstdCompressor:
    settings = zstd.ZstdCompressionParameters(
        format=zstd.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstd.STRATEGY_BTOPT,
        min_match=3,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
    )
    d = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    d.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=d, compression_params=settings)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the window thresholds; `weights` is empty if only `prior` is known."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    prior: float

    def evidence(self, texts: Iterable[str | None]) -> np.ndarray:
        """One row of features per text: how many of its windows, and which share, save how many bytes."""
        plain, tox = _compressor(self.ordinary), _compressor(self.toxic)
        rows = []
        for text in texts:
            windows = _windows(_words(text)) or [b""]
            saved = np.array([len(plain.compress(w)) - len(tox.compress(w)) for w in windows])
            row = [1.0, np.log1p(len(saved)) / 4, saved.clip(-2, 6).sum() / (len(saved) + 2)]
            for least in (1, 2, 3, 5):
                n = (saved >= least).sum()
                share = n / (len(saved) + 1)
                row += [min(n, 5) / 3, np.sqrt(share) * 2, min(n, 8) * min(share, 0.2)]
                row += [float(n >= k) for k in (1, 2, 3)] + [float(share >= k) for k in (0.04, 0.08, 0.12, 0.2)]
            rows.append(row)
        return np.array(rows, dtype=float).reshape(len(rows), 43)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        texts = list(texts)
        if not self.weights:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ np.array(self.weights), -50, 50)))


def fit_texts(toxic: list[str], ordinary: list[str], prior: float) -> ToxicityModel:
    """Train both dictionaries on all texts, and calibrate the thresholds by cross-fitting.

    Each half of the texts is measured with a toxic dictionary trained on the
    other half. `prior` is the share of toxic texts among all labelled ones; it
    weighs the classes, which the sample may hold in other proportions.
    """
    if len(toxic) < 4 or len(ordinary) < 4:
        return ToxicityModel(b"", b"", (), prior)
    base = _train([w for t in ordinary for w in _windows(_words(t))], ORDINARY_BYTES)
    halves = [(_Counts.of(toxic[h::2]), _Counts.of(ordinary[h::2])) for h in (0, 1)]
    x, y = [], []
    for half in (0, 1):
        model = ToxicityModel(base, _telling(*halves[half]) + base, (), prior)
        for texts, label in ((toxic, 1.0), (ordinary, 0.0)):
            x.append(model.evidence(texts[1 - half :: 2]))
            y.append(np.full(len(x[-1]), label))
    x, y = np.vstack(x), np.concatenate(y)
    share = np.where(y == 1, prior / len(toxic), (1 - prior) / len(ordinary)) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (share * (p - y)) + 0.1 * w)
    return ToxicityModel(base, _telling(halves[0][0] + halves[1][0], halves[0][1] + halves[1][1]) + base, tuple(map(float, w)), prior)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents: `docs` (doc_id, text), `labels` (doc_id, toxic).

    Rows without a label, id or text are not used. With fewer than four texts
    of a class, every score is the smoothed share of toxic rows.
    """
    marks = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    n = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    prior = (n.get(1, 0) + 1) / (sum(n.values()) + 10)
    in_hash_order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (
        marks.where("toxic = 1").orderBy(*in_hash_order).limit(SAMPLE_TOXIC)
        .unionByName(marks.where("toxic = 0").orderBy(*in_hash_order).limit(SAMPLE_ORDINARY))
    )
    # The chosen ids number at most the two sample sizes, so texts stay where they are.
    sample = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(*in_hash_order, "text")
        .collect()
    )
    return fit_texts([r["text"] for r in sample if r["toxic"]], [r["text"] for r in sample if not r["toxic"]], prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """`docs` with the probability that each whole text is toxic, in column `into`.

    A null or empty text has no windows that save bytes and scores low. Other
    columns pass through; one named `into` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return docs.withColumn(into, score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the ids, chosen by crc32, is held out from fitting."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return with_toxicity(docs, model, "score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
