"""Letter trigrams of texts as numbers, and their counts over a corpus.

Letters a-z have codes 1 to 26, all other letters share 37 further codes, and
any run of other characters is one 0. Three codes make a number below 2^18,
so tables of trigrams have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import portions

CODES = 64
TRIGRAMS = CODES ** 3
_ROWS_AT_ONCE = 200


def code_table() -> np.ndarray:
    """Code of every character, by the low 16 bits of its code point."""
    table = np.array([27 + c % 37 if chr(c).isalpha() else 0 for c in range(1 << 16)], dtype=np.int32)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


def trigrams(text: str, table: np.ndarray) -> np.ndarray:
    """The trigrams of a text, with a gap before and after it."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = table[points & 0xFFFF]
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    return (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]


def trigram_counts(docs: DataFrame, group: Column) -> DataFrame:
    """grp, gram, n: how often each trigram occurs in all texts of each group (null groups left out)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = code_table()
        sums: dict[str, np.ndarray] = {}
        for batch in portions(batches, _ROWS_AT_ONCE):
            found: dict[str, list[np.ndarray]] = {}
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(name, []).append(trigrams(text.as_py() or "", table))
            for name, grams in found.items():
                sums[name] = sums.get(name, 0) + np.bincount(np.concatenate(grams), minlength=TRIGRAMS)
        for name, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])],
                ["grp", "gram", "n"])

    return (docs.select(group.cast("string").alias("grp"), F.col("text").cast("string").alias("text"))
            .where(F.col("grp").isNotNull())
            .mapInArrow(count, "grp string, gram int, n bigint")
            .groupBy("grp", "gram").agg(F.sum("n").alias("n")))
