"""Store checks: declared constraints, load sanity and column profiles.

Constraints are checked in one pass per table, after a grouped count found its
repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groovestore.functions.columns import over_utf16_limit
from groovestore.schemas import SHELF_FILES, STORE_KEYS, STORE_NOT_NULL, STORE_TABLES, TEXT_LIMITS


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _checks(table: str) -> dict[str, Column]:
    """check_name -> predicate marking an offending row of a table joined with its repeated keys."""
    out = {f"not_null:{c}": F.col(c).isNull() for c in STORE_NOT_NULL[table]}
    out.update({f"max_length:{c}": over_utf16_limit(F.col(c), n) for c, n in TEXT_LIMITS[table].items()})
    return out | {"unique_key": F.col("_times").isNotNull()}


def repeated_keys(df: DataFrame, table: str) -> DataFrame:
    """Key values that occur more than once; null counts as a value. Only the keys are shuffled."""
    return df.groupBy(*STORE_KEYS[table]).agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")


def offending_rows(df: DataFrame, repeated: DataFrame, table: str) -> DataFrame:
    """(table_name, check_name, row_json): the rows that fail a declared constraint, once for each that they fail.

    All checks are made in one pass over the table. `repeated` has what `repeated_keys` gave.
    """
    same_key = [df[k].eqNullSafe(repeated[k]) for k in STORE_KEYS[table]]
    rows = df.join(repeated, same_key, "left").select(*[df[c] for c in df.columns], "_times")
    failed = F.array_compact(F.array(*[F.when(p, F.lit(name)) for name, p in _checks(table).items()]))
    row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return rows.where(F.size(failed) > 0).select(F.lit(table).alias("table_name"), F.explode(failed).alias("check_name"), row.alias("row_json"))


def violation_counts(offending: DataFrame) -> DataFrame:
    """(table_name, check_name, violations) for every table and applicable check, 0 included."""
    every = [(t, name) for t in STORE_TABLES for name in _checks(t)]
    found = offending.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("n"))
    checks = offending.sparkSession.createDataFrame(every, "table_name string, check_name string")
    return checks.join(found, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations")
    )


# (check, child table, child columns, parent table, parent columns)
ORPHAN_CHECKS = [
    ("orphan:item_release", "collection_item", ["release_id"], "release", ["release_id"]),
    ("orphan:credit_release", "release_artist", ["release_id"], "release", ["release_id"]),
    ("orphan:credit_artist", "release_artist", ["artist_id"], "artist", ["artist_id"]),
    ("orphan:genre_release", "release_genre", ["release_id"], "release", ["release_id"]),
    ("orphan:genre_name", "release_genre", ["genre_name"], "genre", ["genre_name"]),
    ("orphan:style_release", "release_style", ["release_id"], "release", ["release_id"]),
    ("orphan:style_name", "release_style", ["style_name"], "style", ["style_name"]),
]


def check_load(store: dict[str, DataFrame]) -> DataFrame:
    """Table sizes and orphan counts for every relationship between tables."""
    parts = [
        store[t].agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(F.lit(f"rows:{t}").alias("check"), "count")
        for t in STORE_TABLES
    ]
    for name, child, ccols, parent, pcols in ORPHAN_CHECKS:
        parent_keys = store[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, ccols)]).distinct()
        orphans = store[child].select(*ccols).join(parent_keys, ccols, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(F.lit(name).alias("check"), "count"))
    return _union_all(parts)


def column_profile(store: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, empty strings and exact distinct values of every column."""
    parts = []
    for t in STORE_TABLES:
        df = store[t]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__null"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c == "").alias(f"{f.name}__empty"))
            aggs.append(F.count_distinct(c).alias(f"{f.name}__distinct"))
        one = df.agg(*aggs)
        rows = []
        for f in df.schema.fields:
            empty = f"`{f.name}__empty`" if isinstance(f.dataType, T.StringType) else "CAST(NULL AS BIGINT)"
            rows.append(f"'{f.name}', `{f.name}__null`, {empty}, `{f.name}__distinct`")
        stacked = one.select(
            "_rows",
            F.expr(
                f"stack({len(rows)}, {', '.join(rows)}) AS (column_name, null_count, empty_count, distinct_count)"
            ),
        )
        parts.append(
            stacked.select(
                F.lit(SHELF_FILES[t]).alias("table_name"),
                "column_name",
                F.col("_rows").cast("bigint").alias("row_count"),
                F.col("null_count").cast("bigint"),
                F.col("empty_count").cast("bigint"),
                F.col("distinct_count").cast("bigint"),
            )
        )
    return _union_all(parts)
