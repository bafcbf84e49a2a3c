"""Column expressions over whole texts, where white space is space, tab and the ASCII line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_spaced(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null reads as empty.

    The pattern leaves single spaces alone, so most of a text is copied unmatched.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    words = F.trim(single_spaced(text))
    spaces = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "", 0).otherwise(spaces + 1).cast("long")
