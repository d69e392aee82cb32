"""Measures against plain counts, and the verdicts that follow from them."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelstats.llm import quality_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_plain_counts(make_docs):
    rng = random.Random(8)
    texts = [None, "", " ", "a b c d", "a a a a a", "a a a a a a", "one\ntwo\none\n\none\r\n \n", "x y  z", "🙂 é#é"]
    texts += [" ".join(rng.choices("a bb ccc the\nthe #x |".split(" "), k=n)) for n in range(5, 120)]
    texts += [" ".join(f"w{i}" for i in range(50_000)) + " w1 w2 w3 w4 w5 w6"]
    docs = make_docs(texts + texts[:3]).withColumn("n_words", F.lit("own column"))
    rows = quality_rules.judged(docs).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        expected = plain((texts + texts[:3])[row.doc_id])
        assert tuple(row)[1:6] == expected, (texts + texts[:3])[row.doc_id]
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.base_failed and row.kept)
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_verdicts_need_no_user_function(make_docs):
    clean = "The committee of the town met in the hall and agreed that it was time for a new bridge over the river."
    texts = [clean, clean.replace(" ", "### "), clean.upper(), " | ".join(clean.split()), "zxq " * 4 + clean[:0]]
    judged = quality_rules.judged(make_docs(texts))
    assert [r.kept for r in judged.orderBy("doc_id").collect()] == [True, False, False, False, False]
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
