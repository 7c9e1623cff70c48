"""Column helpers: phrase flags, multi-value splits, aggregates and links."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that mark an activity comment as inactive.
INACTIVE_PHRASES = ("not active", "inactive")


def contains_any(text: Column, phrases) -> Column:
    """True if the lower-cased text contains any phrase; NULL for NULL text."""
    low = F.lower(text)
    cond = None
    for p in phrases:
        c = low.contains(p.lower())
        cond = c if cond is None else (cond | c)
    return cond


def flag_phrases(df, column: str, phrases, name: str):
    """Add ``name``: whether the lower-cased ``column`` contains any phrase."""
    return df.withColumn(name, contains_any(F.col(column), phrases))


def inactive_flag(comment: Column) -> Column:
    return contains_any(comment, INACTIVE_PHRASES)


def split_multivalue(text: Column, sep: str = "|") -> Column:
    """Distinct pieces of ``text`` split on every ``sep``, sorted; NULL for NULL.

    No trimming; empty pieces are kept, so ``'a|'`` gives ``['', 'a']``.
    """
    return F.sort_array(F.array_distinct(F.split(text, re.escape(sep), -1)))


def non_empty(arr: Column) -> Column:
    """NULL instead of an empty array."""
    return F.when(F.size(arr) > 0, arr)


def sorted_set(col: Column | str) -> Column:
    """Aggregate: sorted distinct non-null values, NULL when there are none."""
    return non_empty(F.sort_array(F.collect_set(col)))


def joined_values(col: Column | str, sep: str = "|") -> Column:
    """Aggregate: non-null values sorted and joined by ``sep``, repeats kept."""
    return F.array_join(non_empty(F.sort_array(F.collect_list(col))), sep)


def link_column(df, column: str, prefix: str, suffix: str, name: str):
    """Add ``name``: an external URL built from ``column`` (NULL for NULL)."""
    return df.withColumn(name, link(column, prefix, suffix))


def link(col: Column | str, prefix: str, suffix: str = "") -> Column:
    """External URL: prefix + percent-encoded value + suffix; NULL for NULL.

    Letters, digits and ``- . _ ~`` stay as they are; a space becomes ``%20``.
    """
    c = F.col(col) if isinstance(col, str) else col
    encoded = F.url_encode(c)  # form encoding, which differs in three characters
    for form, percent in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form), F.lit(percent))
    return F.concat(F.lit(prefix), encoded, F.lit(suffix))
