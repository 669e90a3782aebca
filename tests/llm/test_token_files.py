import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from groovestore.llm import token_files
from groovestore.llm.bpe import Codec, default_tokenizer


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_packing_round_trip(values):
    assert token_files.unpack(token_files.pack(np.array(values, np.uint32)), len(values)).tolist() == values


def test_common_ranks_take_one_byte():
    assert len(token_files.pack(np.zeros(1000, np.uint32))) == 1250


def test_files_hold_every_document_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 50)
    rows = [(i * 3 % 50, f"document {i} " + "word " * (i % 7), i) for i in range(50)]
    rows += [(7, "again", 0), (None, "no id", 0), (60, None, 0), (61, "", 0), (62, "long " * 30_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    packed = token_files.encode_packed(docs, Codec())
    listed = token_files.write_token_files(packed, 50257, scratch).orderBy("file").collect()
    assert len(listed) > 4
    got = token_files.read_token_files(spark, scratch).orderBy("file", "start").collect()
    library = Tokenizer.from_file(default_tokenizer())
    want = sorted((-1 if d is None else d, [*library.encode(t or "").ids, 0]) for d, t, _ in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in got) == want
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert ids == sorted(ids)


def test_ids_are_counted_while_encoding(spark):
    # Made-up texts, one with a special string.
    texts = ["a b a", None, "b <|endoftext|> " * 3, "word " * 2000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 5)], "doc_id long, text string").repartition(3)
    packed = token_files.encode_packed(docs, Codec()).drop("packed")
    library = Tokenizer.from_file(default_tokenizer())
    want = np.bincount([i for t in texts for i in [*library.encode(t or "").ids, 0]] * 5, minlength=50257)
    assert token_files.token_counts(packed, 50257).tolist() == want.tolist()


def test_starts_and_checksums(spark, tmp_path):
    texts = {5: "b c", 2: "a", 9: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in token_files.document_token_files(spark, str(tmp_path)).collect()}
    library = Tokenizer.from_file(default_tokenizer())
    start = 0
    for doc in sorted(texts):
        ids = [*library.encode(texts[doc] or "").ids, 0]
        assert got[doc]["start"] == start and got[doc]["n_tokens"] == len(ids)
        assert got[doc]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_files.document_token_files(spark, str(tmp_path)).count() == 0
