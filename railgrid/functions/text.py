"""Text predicates with the matching rules the reports need."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any_ascii_ci(text: Column | str, needles: Sequence[str]) -> Column:
    """True when ``text`` contains any needle, ignoring case for ASCII letters only.

    Java's ``(?i)`` flag without ``UNICODE_CASE`` folds A-Z/a-z and nothing
    else, so 'É' and 'é' stay different, as in a plain SQL ``LIKE``. NULL text
    gives NULL, which a filter treats as false.
    """
    t = F.col(text) if isinstance(text, str) else text
    pattern = "(?i)(?:" + "|".join(re.escape(n) for n in needles) + ")"
    return t.rlike(pattern)


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(t)
