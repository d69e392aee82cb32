"""How text filters overlap: what each removes, in any order, and what another would have removed anyway.

Five filters judge each document: A too few words, B too few different words, C too many capitals, D symbols of
markup or code, E a copy of a document with a smaller id. The first four depend on the text alone. Whether a
document is a copy depends on all others, so copies are found by a stream that can run on as files arrive.

The stream takes the files in micro-batches until none is left. Its state keeps, for each text, the smallest id
met so far. A document is counted under its mask, the set of filters it fails, per part of the corpus. When a
smaller id of the same text arrives, the earlier document's count is taken back and given again with filter E in
its mask. The counters are the sum of these signed changes, so they are right after every micro-batch.

Texts are grouped for the state, ``texts_per_group`` or so together. Each task first keeps the smallest id of a
text and counts its other copies itself, so a text with very many copies sends one row per task to its group.

A null text counts as empty; a null language is the part ''. Rows that repeat an id share its fate: copies of
each other they are not, since neither id is smaller. A row without an id is no copy and has none. Of several
labels of one document the highest counts.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelstats.llm.documents import map_rows, stored
from reelstats.session import new_work_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes that go on with a code point in UTF-8.
FURTHER_BYTES = bytes(range(0x80, 0xC0))
TEXTS_PER_GROUP = 64
_TEXTS_IN_TASK = 1 << 17
_CHANGES = "part string, mask int, good boolean, toxic boolean, n bigint"


def failed(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()  # bytes split at ASCII white space only
    n_chars = len(text.translate(None, FURTHER_BYTES))
    return (1 * (len(words) < MIN_WORDS)
            + 2 * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            + 4 * (100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * n_chars)
            + 8 * (len(text) > len(text.translate(None, SYMBOLS))))


def judged_alone(docs: DataFrame) -> DataFrame:
    """doc_id, part, text_key, mask: every document by the filters that need no other document."""
    def make():
        def row(doc_id, part, text):
            text = text or b""
            return doc_id, part or "", blake2b(text, digest_size=16).digest(), failed(text)
        return row

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("text").cast("binary")),
                    make, "doc_id bigint, part string, text_key binary, mask int")


Firsts = dict[bytes, tuple[int, Counter]]


def take_in(firsts: Firsts, changes: Counter, key: bytes, doc_id: int, cell: tuple, n: int) -> None:
    """Count ``n`` rows of a document and correct what a smaller id changes.

    ``firsts`` has the smallest id of each text and the cells in which its rows are counted.
    """
    known = firsts.get(key)
    if known and known[0] < doc_id:
        changes[as_copy(cell)] += n
        return
    changes[cell] += n
    if known and known[0] == doc_id:
        known[1][cell] += n
        return
    if known:
        for earlier, m in known[1].items():
            changes[earlier] -= m
            changes[as_copy(earlier)] += m
    firsts[key] = doc_id, Counter({cell: n})


def as_copy(cell: tuple) -> tuple:
    part, mask, *labels = cell
    return part, mask | COPY, *labels


def first_of_task(docs: DataFrame, n_groups: int) -> DataFrame:
    """group_id, text_key, doc_id and changes: per task one document of each text; the others are counted already."""
    names = ["group_id", "text_key", "doc_id", "part", "mask", "good", "toxic", "n"]

    def rows(firsts: Firsts, changes: Counter) -> pa.RecordBatch:
        found = []
        for key, (doc_id, cells) in firsts.items():
            for cell, n in cells.items():
                changes[cell] -= n  # its group decides
                found.append((int.from_bytes(key[:8]) % n_groups, key, doc_id, *cell, n))
        found += [(crc32(repr(cell).encode()) % n_groups, None, 0, *cell, n) for cell, n in changes.items() if n]
        types = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 8, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, changes = {}, Counter()
        for batch in batches:
            for doc_id, key, *cell in zip(*(c.to_pylist() for c in batch.columns)):
                if doc_id is None:
                    changes[tuple(cell)] += 1
                else:
                    take_in(firsts, changes, key, doc_id, tuple(cell), 1)
            if len(firsts) > _TEXTS_IN_TASK:
                yield rows(firsts, changes)
                firsts, changes = {}, Counter()
        yield rows(firsts, changes)

    return docs.select("doc_id", "text_key", "part", "mask", "good", "toxic").mapInArrow(
        run, f"group_id bigint, text_key binary, doc_id bigint, {_CHANGES}")


def changes_of_group(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Signed changes of the counters by the new documents of a group of texts."""
    firsts: Firsts = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for text_key, doc_id, part, mask, good, toxic, n in zip(*(frame[c].tolist() for c in (
                "text_key", "doc_id", "part", "mask", "good", "toxic", "n"))):
            cell = part, mask, good, toxic
            if text_key is None:
                changes[cell] += n
            else:
                take_in(firsts, changes, text_key, doc_id, cell, n)
    state.update((pickle.dumps(firsts),))
    yield pd.DataFrame([(*cell, n) for cell, n in changes.items() if n], columns=["part", "mask", "good", "toxic", "n"])


def update_counters(documents: DataFrame, labels: DataFrame, folder: str, n_groups: int) -> DataFrame:
    """part, mask, good, toxic, n: the counters after all files of the stream ``documents``.

    State and changes are kept below ``folder``. A later call with the same folder and ``n_groups`` takes in
    only the files that have arrived since.
    """
    flags = stored(labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")), "label-flags")
    labelled = judged_alone(documents).join(flags, "doc_id", "left").fillna(False, ["good", "toxic"])
    changes = (first_of_task(labelled, n_groups).groupBy("group_id")
               .applyInPandasWithState(changes_of_group, _CHANGES, "texts binary", "append", GroupStateTimeout.NoTimeout))
    (changes.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
     .option("checkpointLocation", f"{folder}/checkpoint").start(f"{folder}/changes").awaitTermination())
    return (documents.sparkSession.read.schema(_CHANGES).parquet(f"{folder}/changes")
            .groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0"))


def interactions(counters: DataFrame) -> DataFrame:
    """What each filter does in each order of all filters, per part.

    kept: documents left after the step; removed: those it removes; redundant: those that fail it but were
    removed earlier; unique_fails: those that fail it alone; good_lost and toxic_lost: removed ones so labelled;
    shapley: what the filter removes over all orders together.
    """
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    orders = [("".join(order), step, sum(bits[f] for f in order[:step - 1]), bits[order[step - 1]])
              for order in permutations(FILTERS) for step in range(1, len(order) + 1)]
    # a step depends on which filters came before it, not on their order
    steps = F.explode(F.array(*[F.struct(F.lit(before).alias("before"), F.lit(own).alias("own"))
                                for before, own in sorted({o[2:] for o in orders})]))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    n, none = F.col("n"), F.lit(0).cast("bigint")
    per_step = (counters.select("*", steps.alias("s")).select("*", "s.*").groupBy("part", "before", "own").agg(
        F.sum(F.when(~fails & ~gone, n).otherwise(none)).alias("kept"),
        F.sum(F.when(fails & ~gone, n).otherwise(none)).alias("removed"),
        F.sum(F.when(fails & gone, n).otherwise(none)).alias("redundant"),
        F.sum(F.when(F.col("mask") == F.col("own"), n).otherwise(none)).alias("unique_fails"),
        F.sum(F.when(fails & ~gone & F.col("good"), n).otherwise(none)).alias("good_lost"),
        F.sum(F.when(fails & ~gone & F.col("toxic"), n).otherwise(none)).alias("toxic_lost"),
        # of the filters that a document fails, each comes first in equally many orders
        F.sum(F.when(fails, n * F.expr(f"{len(orders) // len(FILTERS)} div bit_count(mask)")).otherwise(none)).alias("shapley")))
    every = counters.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, own int")
    return every.join(per_step, ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """The interactions of the filters on all documents in the Parquet files of ``path``, read as a stream."""
    table = spark.read.parquet(path)
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream takes a table of a single file by a pattern only
    documents = (spark.readStream.schema(table.schema)
                 .option("maxFilesPerTrigger", spark.sparkContext.defaultParallelism).parquet(pattern))
    n_groups = table.count() // TEXTS_PER_GROUP + 1
    return interactions(stored(update_counters(documents, labels, new_work_dir(spark, "filter-audit"), n_groups), "filter-counters"))
