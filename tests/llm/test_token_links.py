import hashlib
import os

import sentencepiece
from tokenizers import Tokenizer

from groovestore.llm.bpe import _byte_of_char
from groovestore.llm.tables import read_table
from groovestore.llm.token_links import with_token_links


def brute_force(docs):
    """Measures from whole texts, encoded by both libraries, with every pair of tokens compared."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    as_byte = _byte_of_char()

    def spans(parts):
        ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        return list(zip([0, *ends[:-1]], ends, strict=True))

    links, groups, counts = {}, {}, {}
    for i, (_, text) in enumerate(docs):
        links[i], groups[i] = [], ("", 0, 0, 0)
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            a_bytes = [bytes(as_byte[c] for c in first.id_to_token(t)) for t in a]
            names = [second.id_to_piece(t) for t in b]
            b_bytes = [bytes([int(n[3:5], 16)]) if second.is_byte(t) else n.replace("▁", " ").encode() for t, n in zip(b, names, strict=True)]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a_spans, b_spans = spans(a_bytes), spans(b_bytes)
                links[i] = [(x, y) for x, (s, e) in zip(a, a_spans, strict=True) for y, (f, g) in zip(b, b_spans, strict=True) if s < g and f < e]
                cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
                parts = ["|".join(",".join(str(t) for t, (_, e) in zip(ids, at, strict=True) if lo < e <= hi) for ids, at in ((a, a_spans), (b, b_spans)))
                         for lo, hi in zip([0, *cuts[:-1]], cuts, strict=True)]
                groups[i] = (hashlib.sha256(";".join(parts).encode()).hexdigest(), len(a), len(b), len(parts))
        for pair in set(links[i]):
            counts[pair] = counts.get(pair, 0) + 1
    top = {}
    for (x, _), n in counts.items():
        top[x] = max(top.get(x, 0), n)
    return sorted(
        ((doc_id, *groups[i][1:], len(links[i]), sum(counts[p] == top[p[0]] for p in links[i]), sum(counts[p] for p in links[i]), groups[i][0])
         for i, (doc_id, _) in enumerate(docs)), key=repr)


def test_links_of_odd_texts(spark):
    # Made-up texts: copies, white space of all kinds, special strings, characters outside a vocabulary, one long text.
    texts = ["unbelievable tokenization", "unbelievable tokenization", "Tokens  with   spaces ", "  led by spaces", "tabs\tand\nlines\r\n x", None, "",
             " ", "   ", "<|endoftext|> and <s>", "ﬁne café ﬂow 東京タワー 🎸🎸", "it's 12345.678, isn't it?", "low▁line", "▁", "a\xa0 b　 c \x1c d", "x" * 400,
             "a\x00b", "word " * 500, " <0x41> ", "Ärger über Straßen"]
    docs = list(enumerate(texts)) + [(None, "unbelievable"), (3, "again")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, with_token_links(df).collect()), key=repr) == brute_force(docs)
    assert with_token_links(df.limit(0)).count() == 0


def test_links_of_a_corpus(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.001", "documents").where("length(text) < 1500")
    docs = [tuple(r) for r in df.select("doc_id", "text").collect()]
    assert len(docs) > 50 and sorted(map(tuple, with_token_links(df).collect()), key=repr) == brute_force(docs)
