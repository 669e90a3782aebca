"""Pagination chains of fetch runs.

A run's chain ends at the first page p whose `pagination.pages` is missing or
at most p; an empty page does not end it. A run is complete when that last
page exists and every page 1..last_page has a usable landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_chain(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Per batch_id with any landed row: last_page, complete, missing_pages.

    `pages` is the one-row-per-(batch_id, page) scan of usable pages. When no
    page ends the chain, pages are counted up to the largest page number the
    run requested in any landing.
    """
    per_batch = pages.groupBy("batch_id").agg(
        F.min(
            F.when(F.col("pages").isNull() | (F.col("pages") <= F.col("page")), F.col("page"))
        ).alias("last_page"),
    )
    requested = landed.groupBy("batch_id").agg(F.max("page").alias("max_requested"))
    bounded = requested.join(per_batch, "batch_id", "left")
    bound = F.coalesce(F.col("last_page"), F.col("max_requested"), F.lit(0))
    present = (
        pages.select("batch_id", "page")
        .join(bounded.select("batch_id", bound.alias("bound")), "batch_id")
        .where((F.col("page") >= 1) & (F.col("page") <= F.col("bound")))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    return (
        bounded.join(present, "batch_id", "left")
        .select(
            "batch_id",
            F.col("last_page").cast("int").alias("last_page"),
            (
                F.col("last_page").isNotNull()
                & (F.coalesce(F.col("present"), F.lit(0)) == F.col("last_page"))
            ).alias("complete"),
            F.greatest(bound - F.coalesce(F.col("present"), F.lit(0)), F.lit(0))
            .cast("int")
            .alias("missing_pages"),
        )
    )
