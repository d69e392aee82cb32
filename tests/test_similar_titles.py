"""Similar titles against the edit distance of all pairs."""

import random

from reelstats.functions.text import tag_key_text
from reelstats.plans.catalog import similar_titles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_finds_the_same_pairs_as_comparing_all(spark):
    rng = random.Random(8)
    base = ["The Paper Boat", "A Long Way Down the River", "Été à la Mer 😀 Bleue", "Night of the Quiet Harbour " * 3, "Short", "X" * 80]
    titles = []
    for text in base * 25:
        letters = list(text)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 9])):
            at = rng.randrange(len(letters))
            letters[at:at + rng.choice([0, 1])] = rng.choice(["", "e", "é", "xy", " "])
        titles.append("".join(letters) + rng.choice([" (1999)", " (1999)", " (2000)", " (1999) (Le Film)", " (2007-)", ""]))
    titles += [titles[0], titles[0].upper(), titles[3] + " "]
    movies = spark.createDataFrame([(i, t, None) for i, t in enumerate(titles)], "movie_id bigint, title string, genres string")

    def year(title):
        last = title.rfind("(")
        return int(title[last + 1:last + 5]) if last >= 0 and title[last + 5:last + 6] == ")" and title[last + 1:last + 5].isdigit() else 0

    keys = {}
    for t in titles:
        key = tag_key_text(t), year(t)
        keys[key] = keys.get(key, 0) + 1
    expected = {(a, b, distance(a, b), keys[a, y], keys[b, z]) for a, y in keys for b, z in keys
                if a < b and y == z and distance(a, b) <= 0.1 * max(len(a), len(b)) + 1e-9}
    found = similar_titles(movies).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == expected and len(expected) > 100
    assert similar_titles(movies.limit(0)).count() == 0


def test_keys_are_neither_broadcast_nor_too_many(spark):
    from reelstats.functions.edits import keys_of_longer

    movies = spark.createDataFrame([(1, "The Paper Boat (1999)", None), (2, "The Paper Goat (1999)", None)],
                                   "movie_id bigint, title string, genres string")
    plan = similar_titles(movies)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert len([*keys_of_longer("Night of the Quiet Harbour " * 20, 0, 0.1)]) < 3 * 540
