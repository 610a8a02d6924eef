"""The word search against a plain scan for every run of every item."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scan(text, items, window=10):
    found, hit, doc = set(), set(), words(text)
    for name, item in items:
        w = words(item)
        n = min(window, len(w))
        runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        at = [i for i in range(len(doc) - n + 1) if tuple(doc[i:i + n]) in runs]
        hit |= {j for i in at for j in range(i, i + n)}
        found |= {str(name if name is not None else "")} if at else set()
    return len(doc), sorted(hit), sorted(found)


def made_rows(rng):
    """Made-up items, among them short, equal, empty and null ones, and documents that quote them."""
    pick = lambda n: " ".join(rng.choices(["a", "B", "c1", "É", "d"], k=n))
    items = [(i, pick(rng.randint(8, 40))) for i in range(30)] + [(30, "solo"), (31, "One, two!"), (32, None), (33, ""), (34, "--"), (None, "no id here")]
    items += [(40, items[0][1]), (41, "x " * 25)]
    quote = lambda: rng.choice(items)[1] or ""
    texts = [pick(rng.randint(0, 60)) + rng.choice([" ", ". ", "\n"]) + quote().upper() + " " + pick(5) + quote()[5:60] for _ in range(150)]
    texts += ["", None, "  ", "SOLO", "one_two", "two one two", "x " * 3000, "a " * 9, pick(5000), "é", *texts[:3]]
    return items, texts


def test_found_words_and_items_equal_a_plain_scan(spark):
    items, texts = made_rows(random.Random(3))
    docs = spark.createDataFrame(list(enumerate(texts)), "found_0 long, text string").repartition(3)
    tests = spark.createDataFrame(items, "item_id int, text string")
    expected = {i: by_scan(t, items) for i, t in enumerate(texts)}
    for at_once in (1000, 15):
        rows = contamination.find_test_items(docs, tests, items_at_once=at_once).withColumn("n", contamination.hit_words(F.col("found.hits"))).collect()
        got = {r.found_0: (r.found.n_words, sorted({j for h in r.found.hits for j in range(h.start, h.end)}), sorted(r.found["items"])) for r in rows}
        assert got == expected and all(r.n == len(got[r.found_0][1]) for r in rows)


def test_empty_tables_give_no_finds(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id int, text string")
    assert contamination.find_test_items(docs, none).first().found.asDict(recursive=True) == {"n_words": 2, "hits": [], "items": []}
    assert contamination.find_test_items(docs.limit(0), none).count() == 0


def test_search_skips_words_that_no_item_holds():
    tests = contamination.ItemSet(["q"], [" ".join(f"w{i}" for i in range(10))], 10)
    shifts = tests.patterns[0].shifts
    assert np.median(shifts) == 9 and (shifts == 0).sum() == 1
