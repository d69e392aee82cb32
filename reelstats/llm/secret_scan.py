"""Secrets in every version of every text, each distinct content scanned once.

Texts are addressed by the SHA-256 of their content. A ledger, one Parquet
table per rule version, holds the findings of every content scanned so far,
also of those without any. A scan reads only contents that the ledger does not
know under the current rules, appends their findings, and joins the ledger back
to all rows that hold the content, under whatever path or version.

The ledger is appended to by Spark's own commit, so a scan that stops half way
leaves it as it was. Null texts count as empty and have no secrets. Repeated
rows are returned as often as they occur.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.documents import map_rows, stored

#: Raise this number with every change of ``RULES``: all contents are then scanned again.
RULE_VERSION = 1

#: Kind, pattern, and the group that must have at least so many characters.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
    ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 30),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"), 0, 60),
    ("url_login", re.compile(r"://[^\s/:@]+:([^\s/:@]+)@"), 1, 3),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """kind, start, end (code points, end exclusive) of every secret, by start and then by rule."""
    found = [(match.start(), order, match.end(), kind)
             for order, (kind, pattern, group, least) in enumerate(RULES)
             for match in pattern.finditer(text) if len(match[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def read_ledger(like: DataFrame, ledger: str) -> DataFrame:
    """blob, spans of all contents scanned under the current rules (empty before the first scan)."""
    spark = like.sparkSession
    try:
        return spark.read.schema(f"blob binary, spans {SPANS}").parquet(f"{ledger}/rules-{RULE_VERSION}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob binary, spans {SPANS}")


def scan(versions: DataFrame, ledger: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and spans of every row of ``versions``; ``ledger`` is the folder of the ledger."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    contents = versions.select(id_column, F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    known = read_ledger(versions, ledger).select("blob")
    # copies go before the shuffle, so that a content which many rows hold doesn't fill one task
    unseen = contents.select("blob", "text").dropDuplicates(["blob"]).join(known, "blob", "left_anti")

    def make():
        return lambda blob, content: (blob, [dict(zip(("kind", "start", "end"), s)) for s in secrets_in(content)])

    (map_rows(unseen, make, f"blob binary, spans {SPANS}")
     .write.mode("append").parquet(f"{ledger}/rules-{RULE_VERSION}"))
    # two scans at once may both add a content; stored, so that the join may split the rows of a very common one
    found = stored(read_ledger(versions, ledger).dropDuplicates(["blob"]), "findings")
    return contents.select(id_column, "blob").join(found, "blob").select(id_column, "spans")


def finding_digests(findings: DataFrame) -> DataFrame:
    """doc_id, a count per base kind, and the spans as text: base ones hashed, all of them in full."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return findings.select("doc_id", *map(of_kind, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"),
                           written(F.col("spans")).alias("spans"))
