import re
from itertools import permutations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from groovestore.llm.filter_audit import audit, failure_counts, term_matrix, term_rows, word_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("aB#é \t\n\x0b\x1c  "), max_size=12), max_size=6))
def test_rows_count_words(texts):
    start, column, count, words = term_rows(pa.array(texts, pa.string()))
    words = words.to_pylist()
    for i, text in enumerate(texts):
        at = slice(start[i], start[i + 1])
        found = {words[c]: n for c, n in zip(column[at], count[at], strict=True)}
        assert found == {w: WORD.findall(text).count(w) for w in set(WORD.findall(text))}


def brute_force(docs, labels):
    """The audit by running every order over every document."""
    failed = {}
    for i, (doc_id, text, _) in enumerate(docs):
        t = text or ""
        words = WORD.findall(t)
        checks = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                  bool(re.search(r"[#$%&*|]", t)), any((o or "") == t and d < doc_id for d, o, _ in docs)]
        failed[i] = {f for f, c in zip("ABCDE", checks, strict=True) if c}
    out, shapley = {}, {}
    for part in {s or "" for _, _, s in docs}:
        mine = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                redundant = sum(f in failed[i] for i in mine if i not in left)
                left -= gone
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(failed[i] == {f} for i in mine),
                    *(sum(labels.get(docs[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1))]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_as_if_run(spark):
    # Made-up texts: null, empty, copies within and across sources, long and varied, loud, marked; one row twice.
    varied = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", varied, varied, varied + " $", "SHOUT " * 210, "low " * 210, varied.upper(), "a|b", "low " * 210, "é" * 49 + "A", "é" * 50 + "A"]
    docs = [(i + 1, t, ["x", "y", None][i % 3]) for i, t in enumerate(texts)] + [(3, varied, "x"), (40, varied, "")]
    labels = {3: (1, 0), 4: (1, 1), 6: (0, 1), 9: (None, 1)}
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    given_labels = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit(failure_counts(df, given_labels)).collect()}
    assert got == brute_force(docs, labels)
    assert len(got) == 3 * 120 * 5
    assert audit(failure_counts(df.limit(0), given_labels)).count() == 0


def test_shards_hold_word_counts(spark):
    docs = spark.createDataFrame([(1, "b a b"), (2, None), (3, " a ")], "start long, text string")
    codes = {r["code"]: r["word"] for r in word_codes(docs).collect()}
    rows = {}
    for shard in term_matrix(docs).collect():
        for i, row in enumerate(shard["rows"]):
            at = slice(shard["start"][i], shard["start"][i + 1])
            rows[row["start"]] = {codes[c]: n for c, n in zip(shard["codes"][at], shard["counts"][at], strict=True)}
    assert rows == {1: {"a": 1, "b": 2}, 2: {}, 3: {"a": 1}}
