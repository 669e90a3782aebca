"""Which members the items of a feed have, and of which JSON types.

The shape of an item is not known beforehand, and a typed reading would turn
surprises into nulls. So each page's text is walked as it is, by a small Python
function: it tells 7 from 7.0, which Spark's VARIANT does not keep apart for
all numbers. A page leaves its task as some dozen counts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", int: "integer", float: "float", bool: "boolean", type(None): "null"}


def count_types(items: list) -> dict[tuple[str, str], tuple[int, int]]:
    """(path, type) -> (values, items with at least one) over the members below the given items."""
    values, holders = Counter(), Counter()
    for item in items:
        found, open_values = Counter(), [("", item)]
        while open_values:
            path, value = open_values.pop()
            if isinstance(value, dict):
                below = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
            elif isinstance(value, list):
                below = [(path + "[]", v) for v in value]
            else:
                continue
            found.update((p, _TYPES[type(v)]) for p, v in below)
            open_values += below
        values.update(found)
        holders.update(found.keys())
    return {k: (n, holders[k]) for k, n in values.items()}


def field_types(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run, path and JSON type: how many values there are, and in how many items.

    `pages` (batch_id, page, fetch_id, list_name) names the landings to read and the list that holds their items.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_id, fetch_id, list_name, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Only the kind of a number counts, and some are longer than Python reads.
                document = json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
                counts = count_types(document[list_name])
                rows = [(batch_id, fetch_id, *key, *n) for key, n in counts.items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    names = ["batch_id", "fetch_id", "path", "json_type", "value_count", "item_count"]
    schema = "batch_id long, fetch_id long, path string, json_type string, value_count long, item_count long"
    read = landed.where("status = 200").join(pages.where("list_name IS NOT NULL"), ["batch_id", "page", "fetch_id"])
    counts = read.select("batch_id", "fetch_id", "list_name", "body").mapInArrow(walk, schema)
    # Copies of a landing give the same counts.
    once = counts.dropDuplicates(["batch_id", "fetch_id", "path", "json_type"])
    return once.groupBy("batch_id", "path", "json_type").agg(F.sum("value_count").alias("value_count"), F.sum("item_count").alias("item_count"))
