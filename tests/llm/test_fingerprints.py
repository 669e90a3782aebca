import hashlib
import random

from groovestore.llm.fingerprints import document_fingerprints


def jaccard(a, b):
    def sets(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    a, b = sets(a), sets(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_of_texts_and_their_edits(spark, tmp_path):
    rnd = random.Random(6)

    def word():
        return rnd.choice("bcdfgh") + rnd.choice("aeiou") + str(rnd.randrange(99))

    rows, text = [], ""
    for i in range(120):
        if i % 3:
            text = " ".join(word() for _ in range(rnd.choice([1, 4, 6, 30, 100, 400, 900])))
        rows.append((i * 613 - 900, text + " é" * (i % 2)))
    rows += [(10**12, None), (10**12 + 5, ""), (-5000, "word " * 40_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, reverse=True)
    errors, prints = [], {}
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after, r = text or "", after or "", got[doc]
        k = len(text) // 3
        edited = text[: len(text) - k] + after[:k]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        errors += [r["near_edited"] - jaccard(text, edited), r["near_next"] - jaccard(text, after)]
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert prints.setdefault(edited, r["edited_fingerprint"]) == r["edited_fingerprint"]
    assert max(map(abs, errors)) < 0.2 and sum(map(abs, errors)) / len(errors) < 0.03 and abs(sum(errors)) / len(errors) < 0.01


def test_single_document_and_no_documents(spark, tmp_path):
    one = spark.createDataFrame([(None, "a b c", 1)], "doc_id long, text string, id int")
    one.write.parquet(f"{tmp_path}/one/documents.parquet")
    one.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert [r["near_next"] for r in document_fingerprints(spark, f"{tmp_path}/one").collect()] == [1.0]
    assert document_fingerprints(spark, f"{tmp_path}/none").count() == 0
