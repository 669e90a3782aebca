"""Column functions used by the feed, the merges and the reports."""

from groovestore.functions.columns import (
    clean_year,
    coerce_id,
    notes_json,
    over_utf16_limit,
    present,
    text_or_empty,
    variant_text,
    written_date,
)

__all__ = [
    "clean_year",
    "coerce_id",
    "notes_json",
    "over_utf16_limit",
    "present",
    "text_or_empty",
    "variant_text",
    "written_date",
]
