"""Keys that texts within a number of edits of each other share.

If a text is cut into one piece more than there are edits, some piece stays whole in the other text. Where such a
piece can stand there follows from the edits that may come before and after it. With many edits those places are too
many to list; the pieces are then long enough to tell texts apart wherever they stand.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_PLACED_EDITS = 6  # with more edits than these, keys don't say where a piece stands


def allowed_edits(length: int, max_share: float) -> int:
    """Edits allowed for a pair of texts of which the longer has ``length`` characters."""
    return int(length * max_share + 1e-9)


def _pieces(length: int, n_edits: int) -> Iterator[tuple[int, int, int]]:
    n = n_edits + 1
    return ((i, i * length // n, (i + 1) * length // n) for i in range(n))


def keys_of_shorter(text: str, longer_by: int, max_share: float) -> Iterator[str]:
    """Keys of ``text`` as the shorter of a pair; ``longer_by`` characters were cut off the end of both."""
    length, n_edits = len(text), -1
    longer = length
    while longer - length <= allowed_edits(longer + longer_by, max_share):
        if allowed_edits(longer + longer_by, max_share) != n_edits:
            n_edits = allowed_edits(longer + longer_by, max_share)
            if n_edits > MOST_PLACED_EDITS:
                yield from {f"{n_edits} {text[start:end]}" for _, start, end in _pieces(length, n_edits)}
            else:
                for i, start, end in _pieces(length, n_edits):
                    yield f"{length} {n_edits} {i} {text[start:end]}"
        longer += 1


def keys_of_longer(text: str, longer_by: int, max_share: float) -> Iterator[str]:
    """Keys of ``text`` as the longer of a pair: all that a text within the allowed edits may have."""
    n_edits = allowed_edits(len(text) + longer_by, max_share)
    lengths = range(max(0, len(text) - n_edits), len(text) + 1)
    if n_edits > MOST_PLACED_EDITS:
        sizes = {end - start for length in (lengths[0], lengths[-1]) for _, start, end in _pieces(length, n_edits)}
        yield from {f"{n_edits} {text[start:start + size]}" for size in range(min(sizes), max(sizes) + 1)
                    for start in range(len(text) - size + 1)}
        return
    for length in lengths:
        more = len(text) - length
        for i, start, end in _pieces(length, n_edits):
            # at most i edits before the piece, at most n_edits - i after it
            for moved in range(max(-i, more - (n_edits - i)), min(i, more + n_edits - i) + 1):
                if 0 <= start + moved and end + moved <= len(text):
                    yield f"{length} {n_edits} {i} {text[start + moved:end + moved]}"


@F.pandas_udf(ArrayType(StringType()))
def own_keys(texts: pd.Series, longer_by: pd.Series, max_share: pd.Series) -> pd.Series:
    return pd.Series([[*keys_of_shorter(*row)] for row in zip(texts, longer_by, max_share)])


@F.pandas_udf(ArrayType(StringType()))
def other_keys(texts: pd.Series, longer_by: pd.Series, max_share: pd.Series) -> pd.Series:
    return pd.Series([[*keys_of_longer(*row)] for row in zip(texts, longer_by, max_share)])
