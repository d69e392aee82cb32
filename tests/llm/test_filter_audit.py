"""The filter audit against filters applied one after the other."""

import random
import re
from itertools import permutations

from reelstats.llm import filter_audit

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_by(rows):
    """The names of the filters that each (doc_id, text, lang) fails."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        found.append({f for f, x in fails.items() if x})
    return found


def applied_in_turn(rows, labels):
    fails, found = failed_by(rows), []
    orders = ["".join(o) for o in permutations("ABCDE")]
    for part in {lang or "" for *_, lang in rows}:
        docs = [(fails[i], labels.get(rows[i][0], (0, 0))) for i in range(len(rows)) if (rows[i][2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in orders:
            for f, _ in docs:
                if f:
                    removed_by[min(f, key=order.index)] += 1
        for order in orders:
            left = docs
            for step, name in enumerate(order, 1):
                gone = [label for f, label in left if name in f]
                left = [d for d in left if name not in d[0]]
                found.append((part, order, step, len(left), len(gone), sum(name in f for f, _ in docs) - len(gone),
                              sum(f == {name} for f, _ in docs), sum(g for g, _ in gone), sum(t for _, t in gone), removed_by[name]))
    return sorted(found)


def made_up_rows(n, seed):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "aeiou xyz"]
    texts = [None, "", " ", "É" * 50 + "AB", "A\x1cb"]
    for _ in range(n // 3):
        text = " ".join(rng.choices(words[:rng.choice([8, 300])], k=rng.choice([5, 199, 200, 260])))
        texts.append(text + rng.choice(["", "", " 5%", " " + "LOUD" * 40]))
    return [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in rng.sample(range(10 * n), n)]


def write(spark, rows, path):
    (spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, lang string, mask string, n int")
     .coalesce(1).write.mode("append").parquet(path))


def test_matches_filters_applied_in_turn(spark, tmp_path):
    rows = made_up_rows(90, 1)
    rows += [rows[3], rows[4], (None, rows[5][1], "en"), (None, None, None)]  # repeated rows, rows without an id
    labels = {i: (k % 2, k % 3 // 2) for k, (i, *_) in enumerate(rows) if i is not None and k % 4}
    repeated = [(i, *x) for i, x in labels.items()] + [(i, 0, None) for i in list(labels)[:9]] + [(None, 1, 1)]
    path = str(tmp_path / "documents")
    for start in range(0, len(rows), 8):  # more files than one micro-batch takes
        write(spark, rows[start:start + 8], path)
    found = filter_audit.audit(spark, path, spark.createDataFrame(repeated, "doc_id bigint, quality int, toxic int"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == applied_in_turn(rows, labels)


def test_later_files_take_back_earlier_counts(spark, tmp_path):
    rows = sorted(made_up_rows(60, 2), key=lambda r: -r[0])  # smaller ids come later
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path, folder = str(tmp_path / "documents"), str(tmp_path / "audit")
    for part in (rows[:30], rows[30:]):
        write(spark, part, path)
        stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
        counters = filter_audit.update_counters(stream, labels, folder, n_groups=3)
        seen = rows if part[-1] == rows[-1] else part
        assert sorted(map(tuple, filter_audit.interactions(counters).collect())) == applied_in_turn(seen, {})


def test_empty_table_and_very_long_text(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    write(spark, [], str(tmp_path / "none"))
    assert filter_audit.audit(spark, str(tmp_path / "none"), labels).count() == 0
    assert filter_audit.failed(b"long text " * 500_000) == 2
