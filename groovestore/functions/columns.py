"""Scalar column expressions, all built from Spark's JVM-side functions.

API numbers arrive loosely typed (numbers, digit strings, padded strings,
floats, booleans), so item fields are read as VARIANT and converted here by
branching on the JSON type of each value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus then ASCII digits, anchored at the true end of the text
# (`$` in Java regex would also accept a trailing line break).
_SIGNED_DIGITS = r"\A-?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def present(v: Column) -> Column:
    """True when a variant field exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def variant_text(v: Column) -> Column:
    """The text of a variant value (numbers rendered as text); null for JSON null."""
    return F.try_variant_get(v, "$", "string")


def coerce_id(v: Column) -> Column:
    """Integer coercion of an id-like variant value, as bigint.

    JSON integers are kept, JSON floats are truncated toward zero, a string
    that after trimming spaces is an optional minus and ASCII digits is
    converted. Anything else (booleans, other strings, objects, null, absent)
    becomes null.
    """
    t = _json_type(v)
    text = F.btrim(F.try_variant_get(v, "$", "string"), F.lit(" "))
    return (
        F.when(t == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))
        .when(
            t.startswith("DECIMAL") | (t == F.lit("DOUBLE")) | (t == F.lit("FLOAT")),
            F.try_variant_get(v, "$", "decimal(38,9)").try_cast("bigint"),
        )
        .when((t == F.lit("STRING")) & text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def clean_year(v: Column) -> Column:
    """Release year from a variant: integers kept (0 and negatives too),
    true/false become 1/0, a string of ASCII digits only is converted;
    floats, signed or padded strings and everything else are null."""
    t = _json_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint").try_cast("int"))
        .when(t == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean").cast("int"))
        .when((t == F.lit("STRING")) & text.rlike(_DIGITS), text.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def notes_json(v: Column) -> Column:
    """Free-form notes as compact JSON text with object keys sorted.

    Absent and JSON null stay null; `[]` stays `[]`; a string gains quotes.
    Variant objects keep their keys sorted, so `to_json` writes them in order.
    """
    return F.when(present(v), F.to_json(v))


def text_or_empty(c: Column) -> Column:
    """Null text becomes the empty string; anything else is kept as sent."""
    return F.coalesce(c, F.lit(""))


def written_date(c: Column) -> Column:
    """The calendar date as written in an ISO text such as
    `2019-04-02T18:22:05-07:00`: its first ten characters read as
    yyyy-MM-dd, with no time-zone shift. Null (and text that is not a date)
    gives null."""
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def utf16_length(c: Column) -> Column:
    """Length of a text in UTF-16 code units (supplementary characters count two)."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def over_utf16_limit(c: Column, limit: int) -> Column:
    """True when text is longer than `limit` UTF-16 code units.

    The code-point length bounds the UTF-16 length from both sides, so the
    re-encoding only runs for texts near the limit.
    """
    n = F.length(c)
    return (
        F.when(c.isNull(), F.lit(False))
        .when(n > F.lit(limit), F.lit(True))
        .when(n * 2 <= F.lit(limit), F.lit(False))
        .otherwise(utf16_length(c) > F.lit(limit))
    )


def folded_tag(c: Column) -> Column:
    """What all spellings of a tag have in common: lower case, no spaces around it."""
    return F.lower(F.btrim(c, F.lit(" ")))
