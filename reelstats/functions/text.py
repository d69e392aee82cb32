"""Unicode text normalisation for free-text tags and title search.

Spark SQL has no Unicode normalisation function, so these are Arrow-batched
pandas UDFs: a small per-value helper, with the grouping and joining around
them left to Spark. The module is shipped to the Python workers by value, so
executors need only PySpark, not an installed copy of this package.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstats.functions.columns import as_col


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tag_key_text(value: str | None) -> str | None:
    """NFC, Unicode case folding, outer white space trimmed, inner runs as one blank."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).casefold().split())


def search_key_text(value: str | None) -> str | None:
    """NFKD with combining marks removed, case folded, white space collapsed and trimmed."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


def fold_name_text(value: str | None) -> str | None:
    """Case folded and trimmed, inner white space kept as written."""
    if value is None:
        return None
    return value.casefold().strip()


@F.pandas_udf(StringType())
def _tag_key(values: pd.Series) -> pd.Series:
    # the same steps as tag_key_text, with pandas' vectorised string methods
    keys = values.str.normalize("NFC").str.casefold().str.split().str.join(" ")
    return keys.astype(object).where(values.notna(), None)


@F.pandas_udf(StringType())
def _search_key(values: pd.Series) -> pd.Series:
    return values.map(search_key_text, na_action="ignore")


@F.pandas_udf(StringType())
def _fold_name(values: pd.Series) -> pd.Series:
    return values.map(fold_name_text, na_action="ignore")


# Declared non-deterministic only so that Catalyst evaluates each call once:
# otherwise a filter on the result is pushed below the projection and the
# Python function runs twice per row. The functions themselves are pure.
_tag_key_once = _tag_key.asNondeterministic()
_search_key_once = _search_key.asNondeterministic()
_fold_name_once = _fold_name.asNondeterministic()


def tag_key(text: str | Column) -> Column:
    """The normalised form of a free-text tag or title (null stays null)."""
    return _tag_key_once(as_col(text))


def search_key(text: str | Column) -> Column:
    """Accent-, case- and spacing-insensitive form used by title search."""
    return _search_key_once(as_col(text))


def fold_name(text: str | Column) -> Column:
    """Case-folded, trimmed name used to match genome tag names."""
    return _fold_name_once(as_col(text))


def ascii_lower(text: str | Column) -> Column:
    """Lower-cases A-Z only, leaving every other character as it is."""
    return F.translate(as_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
