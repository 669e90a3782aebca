import random

from groovestore.llm.toxicity import fit, fit_texts, with_toxicity

# Invented words stand in for insults and for ordinary text.
INSULTS = ["blorgface", "snivelwit", "grumblix"]


def made_up_texts(n, toxic, seed):
    rnd = random.Random(seed)
    plain = ["stone", "river", "window", "letter", "garden", "music", "silver", "morning", "table", "paper"]
    texts = []
    for _ in range(n):
        words = [rnd.choice(plain) + rnd.choice(["", "s", "ed", "ly"]) for _ in range(60)]
        if toxic:
            for _ in range(3):
                words[rnd.randrange(60)] = rnd.choice(INSULTS)
        texts.append(" ".join(words))
    return texts


def test_held_out_accuracy():
    model = fit_texts(made_up_texts(200, True, 1), made_up_texts(400, False, 2), 0.3)
    assert (model.scores(made_up_texts(100, True, 3)) >= 0.5).mean() > 0.9
    assert (model.scores(made_up_texts(100, False, 4)) < 0.5).mean() > 0.95
    shouted = [t.upper().replace(" ", "!! ") for t in made_up_texts(50, True, 5)]
    assert (model.scores(shouted) >= 0.5).mean() > 0.9


def test_odd_rows_and_clashing_columns(spark):
    texts = made_up_texts(40, True, 1) + made_up_texts(80, False, 2) + [None, "", "word " * 100_000]
    docs = spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], "doc_id long, text string, toxic int, h int")
    docs = docs.unionByName(docs.where("doc_id = 0"))
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(120)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    out = with_toxicity(docs, fit(docs, labels)).collect()
    assert len(out) == len(texts) + 1
    assert all(0 <= r["toxicity"] <= 1 for r in out)
    assert all(r["toxicity"] < 0.5 for r in out if not r["text"])
    assert len({r["toxicity"] for r in out if r["doc_id"] == 0}) == 1


def test_without_labels_the_score_is_the_prior(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["toxicity"] for r in with_toxicity(docs, fit(docs, empty)).collect()] == [0.1]
    assert with_toxicity(docs.limit(0), fit(docs, empty)).count() == 0
