import random

import numpy as np
import pyarrow as pa

from groovestore.llm.near_duplicates import document_classes, one_of_each, registers, shingles
from groovestore.llm.words import split_words


def shingle_set(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force_classes(rows):
    """Smallest id and size of each class, from all pairs."""
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            equal = (rows[i][1] or "") == (rows[j][1] or "")
            if equal or both and both >= 0.8 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members = {}
    for (doc, _), g in zip(rows, group, strict=True):
        members.setdefault(g, []).append(doc)
    return {doc: (min(m), len(m)) for m in members.values() for doc in m}


def made_up_rows():
    rnd = random.Random(5)

    def text(n):
        return [rnd.choice("bcdfgh") + rnd.choice("aeiou") + str(rnd.randrange(50)) for _ in range(n)]

    rows = []
    for n in (8, 30, 60, 200, 200):
        base = text(n)
        for _ in range(25):
            copy = list(base)
            for _ in range(rnd.randrange(max(1, n // 30))):
                copy[rnd.randrange(n)] = "edited"
            rows.append(" ".join(copy))
    chain = text(100)
    for i in range(0, 60, 4):
        rows.append(" ".join(chain[i:] + text(0) + [f"end{k}" for k in range(i)]))
    rows += [" ".join(text(40)) for _ in range(60)] + ["", "", "a b", "a b", "a c", "la " * 300, "la " * 301, " ".join(text(30_000))]
    rnd.shuffle(rows)
    return list(enumerate(rows))


def test_classes_equal_all_pairs(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in document_classes(spark, str(tmp_path)).collect()}
    assert got == brute_force_classes(rows)


def test_copies_that_repeat_a_line_more_often_are_linked(spark, tmp_path):
    # Made-up texts: one of each pair repeats its first line 300 times, the other twice, and their ends differ.
    rows = []
    for i in range(40):
        line, body = [f"line{i}x{k}" for k in range(10)], [f"body{i}x{k}" for k in range(85)]
        rows += [line * 2 + body + [f"end{i}x{k}" for k in range(8)], line * 300 + body + [f"other{i}x{k}" for k in range(8)]]
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in document_classes(spark, str(tmp_path)).collect()}
    assert got == brute_force_classes(rows) == {i: (i - i % 2, 2) for i in range(80)}


def test_registers_estimate_probability_jaccard():
    rnd = np.random.default_rng(1)
    pool = rnd.integers(1, 2**63, 900).astype(np.uint64)
    weight = rnd.integers(1, 6, (2, 900)).astype(float)
    weight[0, :200] = weight[1, 700:] = 0
    x, y = weight
    both = (x > 0) & (y > 0)
    exact = sum(1 / np.maximum(x / x[d], y / y[d]).sum() for d in np.flatnonzero(both))
    row, col = np.nonzero(weight)
    won = registers(row, pool[col], weight[row, col], 2, 4096)
    assert abs((won[0] == won[1]).mean() - exact) < 0.04


def test_shingles_of_short_and_repeated_texts():
    row, value, times = shingles(split_words(pa.array(["a b", None, "a b", "x x x x x x", "b a", ""])))
    assert row.tolist() == [0, 2, 3, 4] and times.tolist() == [1, 1, 2, 1]
    assert value[0] == value[1] != value[3]


def test_one_document_of_each_class_stays(spark):
    text = " ".join(str(i) for i in range(80))
    rows = [(4, text, 1), (2, text + " x", 2), (2, text + " x", 2), (None, "only one here", 3), (None, "another one", 3), (7, None, 4), (8, "", 5), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    out = one_of_each(docs)
    assert out.columns == docs.columns
    want = [rows[1], *rows[3:]]
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, want))
    assert one_of_each(docs.limit(0)).count() == 0
