import hashlib
import random
import re

import pytest

from groovestore.llm.repeats import document_repeats, find_repeats, without_repeats


def brute_force(rows, window):
    """Kept words per row, by comparing every window with all earlier ones; ids are unique."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_rows():
    rnd = random.Random(3)
    passages = [" ".join(rnd.choice("abcdefghij") + rnd.choice("xyz") for _ in range(n)) for n in (19, 20, 21, 45, 70)]
    rows = []
    for i in range(120):
        parts = [" ".join(rnd.choice("klmnopq") + str(rnd.randrange(300)) for _ in range(rnd.randrange(30))) for _ in range(3)]
        for _ in range(rnd.randrange(3)):
            parts.insert(rnd.randrange(len(parts)), rnd.choice(passages))
        rows.append((i * 7 % 120, rnd.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(200, "la " * 21), (201, "la " * 500), (202, "so la " * 30), (203, None), (204, ""), (205, rows[3][1]), (206, rows[3][1]), (None, rows[5][1])]
    return rows + [(207, "é" * 50 + " \x1c x"), (208, " ".join(str(i % 900) for i in range(60_000)))]


def test_query_equals_brute_force(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = brute_force(rows, 20)
    got = document_repeats(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        n, gone, kept = want[r["doc_id"]]
        assert (r["n_words"], r["n_removed"]) == (n, gone), r["doc_id"]
        assert r["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("window", [3, 8, 40])
def test_other_window_lengths(spark, window):
    rows = [r for r in made_up_rows() if r[0] is not None and r[0] != 208]
    found = {r["id"]: (r["n_removed"], r["kept"]) for r in find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window).collect()}
    want = {doc: (gone, kept) for doc, (_, gone, kept) in brute_force(rows, window).items() if gone}
    assert found == want


def test_cutting_keeps_columns_and_untouched_texts(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"a\n\nb {passage}", 5), (2, f"c {passage} d", 6), (3, "x\n\ny", 7), (3, "x\n\ny", 7), (1, "same id", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    out = without_repeats(docs)
    assert out.columns == docs.columns
    want = [(1, rows[0][1], 5), (1, "same id", 8), (2, "c d", 6), (3, "x\n\ny", 7), (3, "x\n\ny", 7)]
    assert sorted(map(tuple, out.collect())) == sorted(want)
    assert without_repeats(docs.limit(0)).count() == 0
