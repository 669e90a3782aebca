"""Text quality from a document's own evidence and that of its site.

A classifier reads the surface of each text. Its scores are averaged per host
and per section of a host, and every average is shrunk towards the level above:
sections towards their host, hosts towards the whole corpus. How strongly is
estimated from the data (empirical Bayes): the less the groups of a level
differ beyond chance, the more rows a group needs to stand for itself. The
section's posterior then serves as the prior of its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.llm.tables import read_table
from groovestore.session import new_work_dir

# The classifier is fitted on at most this many labelled rows, taken in hash order of their ids.
SAMPLE_ROWS = 20_000
SECTION_PARTS = 32


def surface(text: str = "text") -> list[Column]:
    """Features of a text, each between 0 and about 1: length, symbols, capitals, digits, word length, repeated lines."""
    t = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(t), F.lit(1))

    def share(pattern: str) -> Column:
        return (n - F.length(F.regexp_replace(t, pattern, ""))) / n

    lines = F.split(t, "\n")
    words = F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1
    return [
        F.lit(1.0),
        F.log1p(F.length(t)) / 10,
        share(r"[^\p{L}\p{N}\s.,]"),
        share(r"\p{Lu}"),
        share(r"\p{N}"),
        F.least(n / words / 20, F.lit(2.0)),
        1 - F.size(F.array_distinct(lines)) / F.size(lines),
    ]


def fit_classifier(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Weights of `surface` for `labels` (doc_id, quality); all zero without labelled rows of both kinds."""
    marks = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)")
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    # Texts are joined first, so that only those of the sample are read for their features.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.select("doc_id", "quality", F.array(*surface()).alias("x")).orderBy("doc_id", "x").collect()
    y = np.array([r["quality"] for r in rows], float)
    if not 0 < y.sum() < len(y):
        return [0.0] * len(surface())
    x = np.array([r["x"] for r in rows], float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (p - y) + 0.01 * w)
    return w.tolist()


def _shrunk(groups: DataFrame, parent: str, level: str) -> DataFrame:
    """`groups` (n, total, squares, and the mean `parent` of the level above) with the posterior mean `level`."""
    mean = F.col("total") / F.col("n")
    within = F.greatest(F.col("squares") / F.col("n") - mean * mean, F.lit(0.0))
    row = groups.agg(
        F.sum(within * F.col("n")).alias("within"), F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * (mean - F.col(parent)) ** 2).alias("between"),
    ).first()
    n = row["n"] or 1
    noise = (row["within"] or 0) / n + 1e-9
    # What the group means differ by beyond the noise of their own rows.
    spread = max(((row["between"] or 0) - noise * row["groups"]) / n, 1e-6)
    strength = noise / spread
    return groups.withColumn(level, (F.col("total") + F.lit(strength) * F.col(parent)) / (F.col("n") + F.lit(strength)))


def with_quality(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """(doc_id, document_score, site_score, quality_score) of every document; scores lie between 0 and 1.

    Null hosts and sections are groups like others. An empty text is judged by
    its surface, which has no letters, and by its site.
    """
    w = fit_classifier(docs, labels)
    logit = sum((F.lit(a) * x for a, x in zip(w, surface(), strict=True)), F.lit(0.0))
    key = [F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(k) for c, k in ((host, "host"), (section, "section"))]
    # Three passes need the evidence, which is small beside the texts it is read from.
    path = new_work_dir(docs.sparkSession, "text-evidence")
    docs.select("doc_id", *key, F.greatest(F.least(logit, F.lit(12.0)), F.lit(-12.0)).alias("evidence")).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path).withColumn("document_score", 1 / (1 + F.exp(-F.col("evidence"))))

    score = F.col("document_score")
    sections = scored.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))
    hosts = sections.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    all_rows = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    overall = min(max(all_rows if all_rows is not None else 0.5, 1e-6), 1 - 1e-6)
    hosts = _shrunk(hosts.withColumn("corpus", F.lit(overall)), "corpus", "host_score").select("host", "host_score")
    sections = _shrunk(sections.join(hosts, "host"), "host_score", "site_score").select("host", "section", "site_score")

    prior = F.greatest(F.least(F.col("site_score"), F.lit(1 - 1e-6)), F.lit(1e-6))
    total = F.col("evidence") + F.log(prior / (1 - prior)) - float(np.log(overall / (1 - overall)))
    # A section may hold a large part of all rows, so each is dealt to several tasks.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SECTION_PARTS))
    sections = sections.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SECTION_PARTS - 1)))).withColumn("part", F.col("part").cast("long"))
    return scored.withColumn("part", part).join(sections, ["host", "section", "part"]).select(
        "doc_id", "document_score", "site_score", (1 / (1 + F.exp(-total))).alias("quality_score")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language as the section."""
    scored = with_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("quality_score") >= 0.5).cast("int"))
