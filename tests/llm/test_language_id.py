"""Languages of small documents, and what hosts and markup add where texts are unclear."""

import random

from pyspark.sql import functions as F

from reelstats.llm import language_id

SENTENCES = {
    "en": "the river was high and nobody could see the bridge that they had built with their own hands in the spring",
    "de": "der fluss war hoch und niemand konnte die brücke sehen die sie im frühling mit ihren eigenen händen gebaut hatten",
    "fr": "la rivière était haute et personne ne pouvait voir le pont que les gens avaient construit au printemps dans la vallée",
}


def corpus(spark, extra=()):
    rng, rows = random.Random(1), []
    for lang, sentence in SENTENCES.items():
        rows += [(" ".join(rng.choices(sentence.split(), k=30)), lang, f"site-{lang}") for _ in range(40)]
    rows += extra
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, lang string, source string")


def test_languages_and_rejections(spark):
    odd = [(None, "en", "site-en"), ("", None, None), ("12 # 34 %", "fr", "site-fr"), ("日本 語の 文章 です 漢字 仮名", None, "site-en"),
           (SENTENCES["de"], "EN ", "site-en"), ((SENTENCES["fr"] + " ") * 2000, "not a code", None)]
    docs = corpus(spark, odd).withColumn("host", F.lit("own column"))
    rows = {r.doc_id: r for r in language_id.identified(docs).collect()}
    assert len(rows) == 126
    assert [rows[i].language for i in range(120)] == [lang for lang in SENTENCES for _ in range(40)]
    assert [rows[120 + i].language for i in range(6)] == ["und", "und", "und", "und", "de", "fr"]
    kept = language_id.with_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == 122
    assert language_id.identified(docs.limit(0)).count() == 0


def test_regions_and_scripts_count_for_their_language(spark):
    docs = corpus(spark).replace({"de": "de-AT", "fr": "fr_Latn_CA"}, subset="lang")
    assert language_id.text_models(docs)[0] == ["de", "en", "fr"]
    rows = {r.doc_id: r.language for r in language_id.identified(docs).collect()}
    assert [rows[i] for i in range(120)] == [lang for lang in SENTENCES for _ in range(40)]


def test_pages_settle_unclear_texts(spark):
    docs = corpus(spark, [("die", None, None), ("on a", None, None), ("on a", None, None)])
    page = "<html LANG='{}'><script>var a;</script><article><h1>t</h1><p>{}<br></p></article></html>"
    pages = spark.createDataFrame(
        [(1, "https://a.example.fr/x", page.format("fr-FR", "on  a")), (2, "http://[bad", page.format("en", "on a")),
         (None, None, None)], "page_id bigint, url string, html string")
    evidence = {r.host: r.declared for r in language_id.page_evidence(pages).collect()}
    assert evidence["a.example.fr"] == "fr"
    languages = {r.doc_id: r.language for r in language_id.identified(docs, pages).collect()}
    assert languages[121] == languages[122] == "fr" and len(languages) == 123
