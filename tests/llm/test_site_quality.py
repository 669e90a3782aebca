from groovestore.llm.site_quality import with_quality


def test_sites_shift_scores_and_sparse_sites_follow_the_level_above(spark):
    good, bad = "An ordinary sentence about stones and rivers, %d.", "###%% $$$ ||| %d ### &&& $$$"
    rows = [(i, good % i, "clean", "en") for i in range(300)] + [(1000 + i, bad % i, "junk", "en") for i in range(300)]
    unclear = "Some words ### and %d marks $$$ here."
    rows += [(2000, unclear % 1, "clean", "en"), (2001, unclear % 1, "junk", "en"), (2002, unclear % 1, "new", "en"), (2003, unclear % 1, "junk", "new")]
    rows += [(2004, None, None, None), (2005, "", "junk", None), (None, good % 1, "clean", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)] + [(1000 + i, 0) for i in range(0, 300, 2)] + [(None, 1)], "doc_id long, quality int")
    out = {r["doc_id"]: r for r in with_quality(docs, labels).collect()}
    assert len(out) == len(rows)
    held_out = [(out[i]["quality_score"] >= 0.5) == (i < 1000) for i in [*range(1, 300, 2), *range(1001, 1300, 2)]]
    assert sum(held_out) / len(held_out) > 0.98
    assert out[2000]["quality_score"] > out[2002]["quality_score"] > out[2001]["quality_score"]
    assert out[2001]["site_score"] < out[2003]["site_score"] < out[2003]["document_score"]
    assert all(0 <= r["quality_score"] <= 1 for r in out.values())
    assert with_quality(docs.limit(0), labels).count() == 0 and with_quality(docs, labels.limit(0)).count() == len(rows)
