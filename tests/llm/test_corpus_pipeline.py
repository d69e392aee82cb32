"""The corpus pipeline on a small folder of tables that the test builds."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, make_docs, tmp_path):
    rng = random.Random(2)
    words = "the river and a bridge of stone over water in winter when nobody came to see that it was old".split()
    body = lambda n: " ".join(rng.choices(words, k=n)) + f" number {'abcdefgh'[n % 8]}."
    item = body(30)
    texts = [f"{body(60 + i)}\nRead more about this on our page" for i in range(6)]
    texts += [texts[1], body(70) + " " + item, "## 12 ##", None]
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {0, 1, 2, 3, 4, 5}
    assert [i for i, t in rows.items() if "Read more" in t] == [0]


def test_odd_columns_and_empty_tables(spark, make_docs, tmp_path):
    docs = make_docs(["A long way down the river, said the old man to his friends in winter.", None, ""]).selectExpr(
        "*", "'x' as `meta.url`", "1 as row_key", "2 as bits")
    for name, table in {"some": docs, "none": docs.limit(0)}.items():
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/{name}/pages.parquet")
        kept = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert [r.doc_id for r in kept] == [0] * (name == "some")
