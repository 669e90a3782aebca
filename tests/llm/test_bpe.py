import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groovestore.llm.bpe import Codec, Lexicon, default_tokenizer, encode_texts, vocabulary

ODD = [
    None, "", " ", "  ", "a", " a", "a  b", "a   b\n", "\n\n b", "x \n y", "it's  'll we've", "tab\t tab", "end ", "end  ",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "é ü 漢字 😀😀  x 　 y", "1234 5.6 ___ a_b", "a\r\n\r\n  b", " \u0085 z", "a \x1c b",
]


@pytest.fixture(scope="module")
def vocab():
    with open(default_tokenizer(), "rb") as f:
        return vocabulary(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def check(texts, vocab, library, lexicon=None):
    got = encode_texts(texts, vocab, lexicon)
    for text, ids in zip(texts, got, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want, repr(text)
        assert vocab.decode(ids.tolist()) == library.decode(want, skip_special_tokens=False)


def test_every_character_as_the_library_has_it(vocab, library):
    chars = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = [" a".join(chars[i : i + 500]) for i in range(0, 0x30000, 500)]
    check(texts, vocab, library)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab 'stré1_.\n\t 漢", max_size=30))
def test_random_texts(vocab, library, text):
    check([text], vocab, library)


def test_lexicon_finds_its_words_only(vocab, library):
    words = [" stop", " stops", " top", " tops", " st", " é", "x"]
    lexicon = Lexicon(Lexicon.compile({w.encode(): vocab.merge(w) for w in words}))
    found = lexicon.find([w.encode() for w in [*words, " sto", " stopss", "", " z" * 30]])
    assert sorted(found[:7]) == list(range(7)) and (found[7:] == -1).all()
    assert Lexicon(Lexicon.compile({})).find([b"a"]).tolist() == [-1]
    suffixes = Lexicon.compile({a + b: [1] for a in (b"x", b"y", b"zz") for b in (b"ing", b"ed")})
    assert suffixes[1] == 7
    check([" stop stops é top x stopper", *ODD], vocab, library, lexicon)


def test_columns_round_trip(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, "word " * 50_000])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    codec = Codec().learn_words(docs)
    out = docs.select("text", "ids", codec.encode("text").alias("tokens")).withColumn("back", codec.decode("tokens")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["tokens"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "") and r["ids"] == "kept"
    both = docs.select("text", codec.round_trip("text").alias("r")).select("text", "r.ids", F.col("r.text").alias("back")).collect()
    assert sorted((r["ids"], r["back"]) for r in both) == sorted((r["tokens"], r["back"]) for r in out)
    empty = docs.limit(0)
    assert empty.select(Codec().learn_words(empty).encode("text")).count() == 0
