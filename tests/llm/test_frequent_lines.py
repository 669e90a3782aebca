import numpy as np

from groovestore.llm.frequent_lines import SeenTwice, document_lines, without_frequent_lines
from groovestore.llm.tables import read_table
from groovestore.llm.words import mix


def brute_force(docs, min_documents=5, min_chars=40):
    """Each text without its frequent lines, the number of its lines and of those dropped."""

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents
                or max(holders[key(x)]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_frequent_lines_stay_in_the_last_document_only(spark):
    # Made-up documents: a shared notice in several spellings, lines at the limits, odd and repeated rows.
    notice, short, wide = "All content on this page is free to use, " * 2, "x" * 39, "é" * 40
    docs = [(i, f"Text {i}\n  {notice.upper() if i % 2 else notice}\r\n{short}\n{wide}\n{notice}") for i in range(6)]
    docs += [(10 + i, f"{'y' * 50}\n{i}\n") for i in range(4)] + [(20, None), (21, ""), (22, "\n\n"), (None, notice), (3, docs[3][1])]
    docs += [(30, f"{notice}\n" * 3000 + "end"), (31, "É" * 40)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "doc_id AS key").repartition(3)
    got = without_frequent_lines(df, counts=("n", "gone"))
    assert got.columns == ["doc_id", "text", "key", "n", "gone"]
    assert sorted(map(tuple, got.drop("key").collect()), key=repr) == brute_force(docs)
    assert without_frequent_lines(df).columns == df.columns
    assert without_frequent_lines(df.limit(0)).count() == 0


def test_all_documents_of_a_folder(spark, data_dir):
    import hashlib

    docs = [tuple(r) for r in read_table(spark, f"{data_dir}/odd", "documents").select("doc_id", "text").collect()]
    want = [(d, n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, gone in brute_force(docs)]
    assert sorted(map(tuple, document_lines(spark, f"{data_dir}/odd").collect()), key=repr) == sorted(want, key=repr)


def test_second_filter_knows_what_came_twice():
    values, seen = mix(np.arange(20_000)), SeenTwice()
    seen.add(values)
    assert seen.twice.sum() < 200
    seen.add(values[:5000])
    from groovestore.llm.frequent_lines import _places

    assert seen.twice[_places(values[:5000])].all()
    assert seen.twice[_places(values[5000:])].all(axis=0).mean() < 0.01
