"""Byte-pair encoding through a minimal acyclic transducer of frequent words.

The frequent words of the corpus are encoded once and compiled into a minimal
acyclic automaton: words share prefixes and suffixes, and numbers on its arcs
add up to the word's place in a table of token ids. The automaton is one flat
file that every worker maps into memory. A batch of texts is split at spaces;
its distinct words walk the automaton together, and words it lacks are merged
exactly by the vocabulary's merge order.

Splitting before a space that a visible character follows never changes the
result, because the vocabulary's pattern always starts a new piece there.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.shared_files import write_file
from groovestore.llm.tables import read_table
from groovestore.llm.words import row_slices
from groovestore.session import new_work_dir

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = 40
SLICE_CHARS = 1_500_000
DEFAULT_FILE = "byte_bpe_50k.json"

_BEFORE_WORD = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary file: exact merging of words, special strings and token bytes."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        as_byte = _byte_of_char()
        ranks = {bytes(as_byte[c] for c in token): i for token, i in ids.items() if token not in special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        order = [ids[a + b] for a, b in merges]
        if order != sorted(order):
            raise ValueError("the vocabulary's ids do not follow its merge order")
        self.special = special
        self.split_special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.merge = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.size = max([*ids.values(), *special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in [*((t, i) for t, i in ranks.items()), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = token

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


class Lexicon:
    """A minimal acyclic transducer from words to token ids, stored as one flat array of 32-bit integers.

    Arcs are sorted by (state, byte). `skip` counts the words that sort before
    those behind an arc, so the skips along a word's path add up to its number.
    """

    def __init__(self, flat: np.ndarray):
        arcs, states, words, ids = map(int, flat[:4])
        cut = np.split(flat[4:], np.cumsum([arcs, arcs, arcs, arcs, states, words + 1, ids])[:-1])
        self.key = cut[0].astype(np.int64) << 8 | cut[1]
        self.target, self.skip, self.final, self.start, self.ids = cut[2], cut[3], cut[4], cut[5], cut[6]

    @staticmethod
    def compile(entries: dict[bytes, Sequence[int]]) -> np.ndarray:
        """The flat array for `entries`. States that accept the same endings are one state."""
        words = sorted(entries)
        known: dict[tuple, int] = {}
        below: list[int] = []
        arcs: list[tuple[tuple[int, int], ...]] = []
        finals: list[bool] = []

        def state(lo: int, hi: int, depth: int) -> int:
            final = lo < hi and len(words[lo]) == depth
            out, i = [], lo + final
            while i < hi:
                byte, j = words[i][depth], i
                while j < hi and words[j][depth] == byte:
                    j += 1
                out.append((byte, state(i, j, depth + 1)))
                i = j
            signature = (final, tuple(out))
            if signature not in known:
                known[signature] = len(arcs)
                arcs.append(tuple(out))
                finals.append(final)
                below.append(final + sum(below[t] for _, t in out))
            return known[signature]

        root = state(0, len(words), 0)
        renamed = {root: 0} | {s: s + 1 for s in range(root)}
        rows = []
        for s in sorted(renamed, key=renamed.get):
            skip = int(finals[s])
            for byte, t in arcs[s]:
                rows.append((renamed[s], byte, renamed[t], skip))
                skip += below[t]
        table = np.array(rows, np.int32).reshape(-1, 4).T
        final = np.array([finals[s] for s in sorted(renamed, key=renamed.get)], np.int32)
        start = np.cumsum([0, *(len(entries[w]) for w in words)]).astype(np.int32)
        ids = np.array([i for w in words for i in entries[w]], np.int32)
        return np.concatenate([np.array([len(rows), len(final), len(words), len(ids)], np.int32), table.ravel(), final, start, ids])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1. All words take their next arc at the same time."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(length) - length
        text = np.frombuffer(b"".join(words), np.uint8)
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(length <= LEXICON_WORD_BYTES) if len(self.key) else np.empty(0, np.int64)
        found = np.full(len(words), -1)
        depth = 0
        while len(alive):
            ended = length[alive] == depth
            done = alive[ended]
            good = done[self.final[state[done]] == 1]
            found[good] = number[good]
            alive = alive[~ended]
            key = state[alive] << 8 | text[first[alive] + depth]
            arc = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            hit = self.key[arc] == key
            alive, arc = alive[hit], arc[hit]
            state[alive] = self.target[arc]
            number[alive] += self.skip[arc]
            depth += 1
        return found


class _Numbering(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word):
        self[word] = n = len(self)
        return n


def encode_texts(texts: Sequence[str | None], vocab: Vocabulary, lexicon: Lexicon | None = None) -> list[np.ndarray]:
    """The token ids of each text. Null counts as empty. Special strings become their own ids.

    Texts are taken in runs of about SLICE_CHARS characters, which bounds the
    memory for their words however many rows a batch has.
    """
    out: list[np.ndarray] = []
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= SLICE_CHARS or i == len(texts) - 1:
            out += _encode_slice(texts[start : i + 1], vocab, lexicon)
            start, held = i + 1, 0
    return out


def _encode_slice(texts: Sequence[str | None], vocab: Vocabulary, lexicon: Lexicon | None) -> list[np.ndarray]:
    """Look up or merge each distinct word of `texts` once and put the ids together."""
    numbers, codes, ends = _Numbering(), [], []
    number = numbers.__getitem__
    for text in texts:
        text, at = text or "", 0
        for special in [*vocab.split_special.finditer(text), None]:
            part = text[at : special.start()] if special else text[at:] if at else text
            if part:
                words = _BEFORE_WORD.split(part) if _LOOSE_SPACE.search(part) else part.split(" ")
                codes.append(number((words[0],)))
                codes.extend(map(number, words[1:]))
            if special:
                codes.append(number(vocab.special[special[0]]))
                at = special.end()
        ends.append(len(codes))
    keys = list(numbers)
    as_text = ["" if isinstance(k, int) else k[0] if isinstance(k, tuple) else " " + k for k in keys]
    place = lexicon.find([t.encode("utf-8", "replace") for t in as_text]) if lexicon else np.full(len(keys), -1)
    ids = [
        [k] if isinstance(k, int) else lexicon.ids[lexicon.start[p] : lexicon.start[p + 1]].tolist() if p >= 0 else vocab.merge(t)
        for k, t, p in zip(keys, as_text, place.tolist(), strict=True)
    ]
    length = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for word in ids for i in word), np.int32, int(length.sum()))
    code = np.array(codes, np.int64)
    size = length[code]
    stop = np.cumsum(size)
    where = np.arange(int(stop[-1]) if len(stop) else 0) + np.repeat((np.cumsum(length) - length)[code] - (stop - size), size)
    bounds = np.r_[0, stop][ends]
    return np.split(flat[where], bounds[:-1])


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """The `n` most frequent words of all texts, each with the space before it.

    Every batch counts its words and passes on those that make up at least one
    in 20 * n of them, so a count is short by that share of all words at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.list_flatten(pc.split_pattern(batch.column(0).cast(pa.large_string()), " "))
            counts = words.value_counts()
            kept = pc.greater_equal(counts.field("counts"), max(2, len(words) // (20 * n)))
            yield pa.RecordBatch.from_arrays(
                [counts.field("values").filter(kept).cast(pa.string()), counts.field("counts").filter(kept)], ["word", "n"]
            )

    counted = docs.select("text").where("text IS NOT NULL").mapInArrow(count, "word string, n long")
    rows = (
        counted.where(f"octet_length(word) BETWEEN 1 AND {LEXICON_WORD_BYTES - 1} AND NOT word RLIKE '^\\\\s'")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n).collect()
    )
    return [" " + r["word"] for r in rows]


class Codec:
    """Encodes and decodes columns with one vocabulary file and, if given, a lexicon of a corpus."""

    def __init__(self, tokenizer: str | None = None):
        with open(tokenizer or default_tokenizer(), "rb") as f:
            self.content = f.read()
        self.lexicon_file: str | None = None

    def learn_words(self, docs: DataFrame) -> Codec:
        """Compile the frequent words of `docs` and hand the file to every executor."""
        vocab, spark = vocabulary(self.content), docs.sparkSession
        special = vocab.split_special
        flat = Lexicon.compile({w.encode(): vocab.merge(w) for w in frequent_words(docs) if not special.search(w)})
        name = f"lexicon-{uuid.uuid4().hex}.bin"
        path = f"{new_work_dir(spark, 'lexicon')}/{name}"
        write_file(path, flat.tobytes())
        spark.sparkContext.addFile(path)
        self.lexicon_file = name
        return self

    def encode(self, text):
        """Column of token ids (array<int>) of a text column."""
        content, file = self.content, self.lexicon_file

        @F.pandas_udf("array<int>")
        def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = Lexicon(np.memmap(SparkFiles.get(file), np.int32, "r")) if file else None
            for texts in batches:
                yield pd.Series(encode_texts(list(texts), vocabulary(content), lexicon), dtype=object)

        return ids(text)

    def decode(self, ids):
        """Column of texts of a column of token ids; null ids give null."""
        content = self.content

        @F.pandas_udf("string")
        def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series([None if r is None else vocabulary(content).decode(r.tolist()) for r in rows], dtype=object)

        return text(ids)

    def round_trip(self, text):
        """Column of (ids, text): what `encode` gives and what `decode` makes of it, by one worker instead of two."""
        content, file = self.content, self.lexicon_file

        @F.pandas_udf("ids array<int>, text string")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            lexicon = Lexicon(np.memmap(SparkFiles.get(file), np.int32, "r")) if file else None
            vocab = vocabulary(content)
            for texts in batches:
                # Results leave in small parts, so that a batch is never held in all its forms at once.
                for a, b in row_slices(pa.array(texts, pa.string())):
                    ids = encode_texts(list(texts.iloc[a:b]), vocab, lexicon)
                    yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series([vocab.decode(i.tolist()) for i in ids], dtype=object)})

        return both(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    codec = Codec().learn_words(docs)
    encoded = docs.select("doc_id", codec.round_trip("text").alias("r")).select("doc_id", "r.ids", "r.text")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        # The text form of the array needs no string object per id.
        F.sha2(F.replace(F.btrim(F.col("ids").cast("string"), F.lit("[]")), F.lit(", "), F.lit(",")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
