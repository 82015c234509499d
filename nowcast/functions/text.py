"""Label, text and map helpers.

Origin labels arrive as free text. The published rules compare them exactly (case, blanks
and Unicode form matter), except the source-side filter, which ignores letter case and
trailing blanks the way a case-insensitive database collation does.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

# Bucket name for every label outside an allow-list, NULL included, as the result tables spell it.
OTHER_BUCKET = "Otros"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: str | Column) -> Column:
    """Delete every ASCII apostrophe (U+0027); nothing else changes."""
    return F.regexp_replace(_col(c), "'", "")


def sanitize_label(c: str | Column) -> Column:
    """Keep only the characters from '1' (U+0031) to 'z' (U+007A), in order.

    Whitespace, '0', punctuation below '1' and every non-ASCII character are dropped, while
    ``:;<=>?@[]^_``, backslash and backtick stay.
    """
    return F.regexp_replace(_col(c), "[^1-z]+", "")


def equals_ignoring_case(c: str | Column, name: str) -> Column:
    """Case-insensitive equality that ignores trailing blanks on both sides.

    Leading and inner blanks and accents still matter, and NULL never matches.
    """
    return F.lower(F.rtrim(_col(c))) == F.lower(F.rtrim(F.lit(name)))


def starts_in_any_case(c: str | Column, name: str) -> Column:
    """True where the text starts with any case form of the name's first letter.

    Wider than :func:`equals_ignoring_case`, but a scan can apply it to its row groups.
    """
    if not name.strip():
        return F.lit(True)
    first = name[0].lower()
    forms = [char for char in map(chr, range(0x3000)) if char.lower()[:1] == first] or [name[0]]
    condition = F.lit(False)
    for char in forms:
        condition |= _col(c).startswith(char)
    return condition


def bucket_label(c: str | Column, allowed: Iterable[str], other: str = OTHER_BUCKET) -> Column:
    """The label itself when it is exactly an allow-list entry, else ``other`` (NULL included)."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(other))


def parse_json_map(c: str | Column) -> Column:
    """Parse JSON object text into a map of texts; text that is not an object gives NULL.

    Values stay text, so one that isn't a number doesn't cost the others.
    """
    return F.from_json(_col(c), MapType(StringType(), StringType()))


def map_lookup_default(m: str | Column, key: str, default) -> Column:
    """The whole number stored under ``key``, ``default`` when the key is absent or the map is NULL.

    A key stored with a NULL value gives NULL, not the default; ``coalesce`` would get this
    wrong, so presence is tested first.
    """
    m = _col(m)
    value = F.try_element_at(m, F.lit(key)).try_cast("long")
    return F.when(F.map_contains_key(m, F.lit(key)), value).otherwise(F.lit(default))


def fold_label_text(label: str | None) -> str | None:
    """Unicode NFC, surrounding white space removed, lower case: the spelling-insensitive form."""
    if label is None:
        return None
    return unicodedata.normalize("NFC", label).strip().lower()


def _fold_label_udf():
    # Built inside a factory so the function is shipped to Python workers by value and does
    # not require this package to be importable on the executors.
    def fold(labels: pd.Series) -> pd.Series:
        import unicodedata as ud

        return labels.map(lambda v: None if v is None else ud.normalize("NFC", v).strip().lower())

    return F.pandas_udf(fold, StringType())


fold_label = _fold_label_udf()
fold_label.__doc__ = """Vectorised :func:`fold_label_text`. Spark has no Unicode normalisation built in, so this
runs in Python; callers apply it to distinct labels only, never to raw rows."""
