"""The language of each document, from its text and from where it was found.

Four kinds of evidence are fused as log probabilities per language:

* the text, under letter-trigram models learned from all documents that declare a language;
* the language declared by the markup of the page that holds the text;
* the top-level domain of the page's address;
* the languages usual on the page's host. These priors come from grouped counts
  of what the texts alone suggest, smoothed from all documents to the domain and
  from the domain to the host, so that small hosts lean on their domain.

A further hypothesis, ``und``, stands for letters in no known order. A text with
no letters, or one that fits ``und`` best, is rejected.

Null and empty texts have no letters. Missing evidence of any kind counts for
no language. Repeated rows are judged alike; rows without an id are returned
and judged, but cannot be removed by ``with_known_language``.
"""

from __future__ import annotations

import html
import re
from urllib.parse import urlsplit

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.char_ngrams import CODES, TRIGRAMS, code_table, trigram_counts, trigrams
from reelstats.llm.documents import map_rows, stored, without_ids

UNKNOWN = "und"
LANGUAGE_CODE = "^[a-z]{2,3}$"
#: Trigrams of one text depend on each other; a text counts as at most so many independent ones.
MAX_TEXT_EVIDENCE = 100
#: Log probability of a letter if letters came in no order.
NO_ORDER = float(np.log(1 / 27))
DECLARED_RELIABILITY = 0.9
DOMAIN_RELIABILITY = 0.6
PRIOR_DOCUMENTS = 20
#: Top-level domains that suggest a language.
DOMAIN_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en",
                    "au": "en", "ie": "en", "it": "it", "nl": "nl", "pt": "pt", "br": "pt", "pl": "pl", "ru": "ru"}
_NO_CONTENT = re.compile(r"<(script|style|h1)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
_ARTICLE = re.compile(r"<article\b.*?</article\s*>", re.S | re.I)
_TAG = re.compile(r"<[^>]*>")
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.I)


def content_key(text: str) -> int:
    """A hash of a text's words that ignores white space."""
    return xxhash.xxh64_intdigest(" ".join(text.split()).encode()) - (1 << 63)


def page_evidence(pages: DataFrame) -> DataFrame:
    """content, host, declared: where each distinct page text was found first, and its markup's language.

    ``pages`` has ``page_id``, ``url`` and ``html``.
    """
    def make():
        def row(page_id, url, source):
            source = source or ""
            article = _ARTICLE.search(source)
            text = html.unescape(_TAG.sub(" ", _NO_CONTENT.sub(" ", article[0] if article else source)))
            declared = _DECLARED.search(source)
            try:
                host = urlsplit(url or "").hostname
            except ValueError:  # not an address
                host = None
            return page_id, content_key(text), host, declared and declared[1].lower()
        return row

    found = map_rows(pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")),
                     make, "page_id bigint, content bigint, host string, declared string")
    return (found.groupBy("content").agg(F.min(F.struct("page_id", "host", "declared")).alias("page"))
            .select("content", "page.host", "page.declared"))


def text_models(docs: DataFrame, declared: str = "lang") -> tuple[list[str], np.ndarray]:
    """The declared languages, and per language the log probability of a trigram's last letter."""
    # the main code of 'pt-BR' or 'zh_Hant'
    language = F.lower(F.regexp_extract(F.trim(F.col(declared).cast("string")), "^[^-_]*", 0))
    rows = trigram_counts(docs, F.when(language.rlike(LANGUAGE_CODE), language)).collect()  # languages x trigrams at most
    languages = sorted({r.grp for r in rows})
    counts = np.full((len(languages), TRIGRAMS), 0.01)
    for r in rows:
        counts[languages.index(r.grp), r.gram] += r.n
    pairs = counts.reshape(-1, CODES * CODES, CODES)
    return languages, np.log(pairs / pairs.sum(axis=2, keepdims=True)).reshape(-1, TRIGRAMS).astype(np.float32)


def text_evidence(docs: DataFrame, models: np.ndarray) -> DataFrame:
    """doc_id, source, content, has_letters, fit (per language, then ``und``) of every document."""
    def make():
        table = code_table()

        def row(doc_id, source, text):
            grams = trigrams(text or "", table)
            grams = grams[grams % CODES != 0]
            if not len(grams):
                return doc_id, source, content_key(text or ""), False, [0.0] * (len(models) + 1)
            weight = min(len(grams), MAX_TEXT_EVIDENCE)
            fit = [float(model[grams].mean()) * weight for model in models]
            return doc_id, source, content_key(text), True, [*fit, NO_ORDER * weight]
        return row

    source = F.col("source") if "source" in docs.columns else F.lit(None)
    return map_rows(docs.select(F.col("doc_id").cast("bigint"), source.cast("string"), F.col("text").cast("string")), make,
                    "doc_id bigint, source string, content bigint, has_letters boolean, fit array<double>")


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def host_priors(evidence: DataFrame, n: int) -> DataFrame:
    """host, prior: smoothed shares of the ``n`` languages on each host."""
    counted = [F.count_if(F.col("guess") == i).alias(f"n{i}") for i in range(n)]
    hosts = stored(evidence.where("has_letters and host is not null").select("host", _best(F.col("fit")).alias("guess"))
                   .groupBy("host").agg(*counted).withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]+$", 0)),
                   "host-languages")
    sums = [F.sum(f"n{i}").alias(f"d{i}") for i in range(n)]
    overall = [x or 0 for x in hosts.agg(*sums).first()]
    everywhere = [(x + 1) / (sum(overall) + n) for x in overall]
    domains = hosts.groupBy("domain").agg(*sums)

    def smoothed(prefix: str, above: list[Column]) -> list[Column]:
        total = sum((F.col(f"{prefix}{i}") for i in range(n)), F.lit(0))
        return [(F.col(f"{prefix}{i}") + PRIOR_DOCUMENTS * above[i]) / (total + PRIOR_DOCUMENTS) for i in range(n)]

    of_domain = smoothed("d", [F.lit(p) for p in everywhere])
    return hosts.join(domains, "domain").select("host", F.array(*smoothed("n", of_domain)).alias("prior"))


def identified(docs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """doc_id, language, confidence (its posterior probability) and kept of every document.

    Documents found on one of ``pages`` take their host and declared language from there; for all
    others, ``source`` stands for the host and the text has to speak for itself.
    """
    languages, models = text_models(docs)
    names = [*languages, UNKNOWN]
    n = len(names)
    evidence = text_evidence(docs, models)
    if pages is None:
        found = evidence.withColumns({"host": F.col("source"), "declared": F.lit(None).cast("string")})
    else:
        where = stored(page_evidence(pages), "page-evidence").withColumnRenamed("host", "page_host")
        found = evidence.join(where, "content", "left").withColumn("host", F.coalesce("page_host", "source"))
    found = stored(found.select("doc_id", "has_letters", "fit", "host", "declared"), "language-evidence")
    priors = stored(host_priors(found, n), "host-priors")
    suggested = F.create_map(*(F.lit(x) for pair in DOMAIN_LANGUAGES.items() for x in pair))
    by_domain = F.when(F.col("host").contains("."), F.try_element_at(suggested, F.substring_index("host", ".", -1)))

    def says(code: Column, reliability: float, i: int) -> Column:
        """Log probability of a hint ``code`` if language ``i`` is the true one."""
        known = code.isin(*languages) if languages else F.lit(False)
        agrees = F.when(code == names[i], reliability).otherwise((1 - reliability) / max(1, n - 1))
        return F.when(F.coalesce(known, F.lit(False)), F.log(agrees)).otherwise(0.0)

    scores = F.array(*(F.get("fit", F.lit(i)) + F.log(F.coalesce(F.get("prior", F.lit(i)), F.lit(1 / n)))
                       + says(F.col("declared"), DECLARED_RELIABILITY, i) + says(F.col("by_domain"), DOMAIN_RELIABILITY, i)
                       for i in range(n)))
    judged = (found.join(priors, "host", "left").withColumn("by_domain", by_domain)
              .select("doc_id", "has_letters", scores.alias("scores")))
    top = F.array_max("scores")
    evidence_sum = F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    language = F.when(F.col("has_letters"), F.get(F.array(*map(F.lit, names)), _best(F.col("scores")))).otherwise(UNKNOWN)
    return (judged.select("doc_id", language.alias("language"), (1 / evidence_sum).alias("confidence"))
            .withColumn("kept", F.col("language") != UNKNOWN))


def with_known_language(docs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents whose language cannot be told."""
    return without_ids(docs, identified(docs, pages).where(~F.col("kept")), "unknown-language")
