import random

import sentencepiece

from groovestore.llm.token_counts import default_model, with_token_counts


def made_up_text(seed, n):
    rnd = random.Random(seed)
    return "".join(rnd.choice(["the", " ", " a", "ing ", "\n", "  ", "é漢", "▁", "x", " stone", " river"]) for _ in range(n))


def test_counts_equal_whole_text_encoding(spark):
    texts = [None, "", " ", "a", "<s> </s>", *(made_up_text(i, 40 * i) for i in range(30))]
    texts += ["nospaces" * 700, "x" * 350 + " " + "y" * 900, " " * 3000, "word " * 40_000]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(8, texts[20], "kept"), (None, texts[21], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    out = with_token_counts(docs, chunk=300, overlap=20).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["n_tokens"] == len(library.encode(r["text"] or "")), repr((r["text"] or "")[:80])
        assert r["digest"] == "kept"


def test_no_documents(spark):
    assert with_token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
