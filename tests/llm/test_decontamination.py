import random

import numpy as np
import pyarrow as pa

from groovestore.llm.decontamination import Items, align, find_leaks, without_leaks


def brute_force(item, text):
    h = np.zeros((len(item) + 1, len(text) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if a == b else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max() / (2 * len(item))


def test_alignment_equals_the_full_table():
    rnd = np.random.default_rng(2)
    for _ in range(200):
        item, text = rnd.integers(0, 4, rnd.integers(1, 15)), rnd.integers(0, 4, rnd.integers(0, 25))
        assert align(item, text) == brute_force(item, text)


def test_edited_copies_are_found_and_clean_documents_stay(spark):
    rnd = random.Random(4)

    def text(n):
        return [rnd.choice("bcdfghkl") + rnd.choice("aeiou") + rnd.choice("mnrst") + rnd.choice(["", "o", "a"]) for _ in range(n)]

    items = [text(rnd.randrange(25, 60)) for _ in range(12)]
    rows, want = [], set()
    for i in range(150):
        words = text(rnd.randrange(1, 200))
        if i % 3 == 0:
            item = rnd.choice([0, 0, 0, *range(12)])
            copy = [w if rnd.random() > 0.12 else "edit" for w in items[item]]
            at = rnd.randrange(len(words))
            words[at:at] = [w.upper() + "!" for w in copy] if i % 2 else copy
            want.add((i, item))
        rows.append((i, " ".join(words), "kept"))
    rows += [(500, None, "kept"), (501, "", "kept"), (502, " ".join(items[3] * 3000), "kept"), (None, " ".join(items[4]), "kept")]
    want |= {(502, 3), (None, 4)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    tests = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (90, None), (91, "too short"), (92, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, tests).collect()}
    assert found == want
    kept = without_leaks(docs, tests)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in rows if r[0] not in {w[0] for w in want})
    assert find_leaks(docs, tests.limit(0)).count() == 0 and find_leaks(docs.limit(0), tests).count() == 0


def test_a_copy_with_a_fifth_of_its_words_edited_is_found_alone_and_beside_an_exact_one(spark):
    # Made-up items and copies; every fifth word of a copy is changed.
    items = [[f"w{i}x{k}" for k in range(30)] for i in range(6)]
    edited = [" ".join("edit" if k % 5 == 4 else w for k, w in enumerate(item)) for item in items]
    rows = [(i, f"before it {text} after it") for i, text in enumerate(edited)] + [(10 + i, " ".join(items[i])) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    want = {(i, i) for i in range(6)} | {(10 + i, i) for i in range(3)}
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, tests).collect()} == want
    assert without_leaks(docs, tests).count() == 0


def test_a_copy_is_aligned_in_full_wherever_its_seeds_lie():
    # Made-up words: the item's opening also stands inside the copy, before the first seed of the copy itself.
    item = [f"w{k}" for k in range(40)]
    copy = ["edit" if k % 4 == 3 and k < 28 else w for k, w in enumerate(item)]
    copy[24:28] = item[:4]
    text = " ".join(["other"] * 50 + copy + ["other"] * 50)
    found = Items.of([1], [" ".join(item)]).matches(pa.array([None, text]))
    words = np.array([int(w[1:]) if w[0] == "w" else -1 for w in text.split()])
    assert found == [(1, 0, brute_force(np.arange(40), words))]
