import re

import numpy as np
import pyarrow as pa

from groovestore.llm import words


def test_words_of_odd_columns(monkeypatch):
    texts = ["a b", None, "", " ", "c", "d\te\x0bf \n", "g h é\x1cx", "long" * 3000 + " end", "a b", "x " * 5000, "ab", "cd"]
    whole = words.split_words(pa.array(texts))
    monkeypatch.setattr(words, "BLOCK_BYTES", 7)
    for column in (pa.array(texts), pa.array(["skipped", *texts])[1:], pa.array(texts).cast(pa.large_string())):
        w = words.split_words(column)
        assert (w.hashes == whole.hashes).all()
        for i, text in enumerate(texts):
            want = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            assert w.text(np.arange(w.first[i], w.first[i + 1])) == " ".join(want)
    assert len(words.split_words(pa.array([], pa.string())).hashes) == 0
    assert (whole.hashes[whole.row(0)] == whole.hashes[whole.row(8)]).all()
    assert len(set(whole.hashes.tolist())) == len({x for t in texts for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")})


def test_equal_windows_have_equal_hashes():
    rnd = np.random.default_rng(0)
    w = words.mix(rnd.integers(0, 2, 400).astype(np.uint64))
    for length in (1, 2, 3, 5, 7, 10, 20):
        h = words.window_hashes(w, length)
        content = [tuple(w[i : i + length].tolist()) for i in range(len(w) - length + 1)]
        assert len(h) == len(content) and len(set(zip(h.tolist(), content, strict=True))) == len(set(content)) == len(set(h.tolist()))
    assert len(words.window_hashes(w[:3], 5)) == 0
