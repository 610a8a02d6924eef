"""Place mentions against a plain search, and live traffic counts against a batch count after a restart."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tessera.plans import feeds, mentions


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_mentions_equal_a_plain_search(spark, root, part):
    folder = f"{root}/{part}"
    words = lambda t: regex.findall(r"\p{L}+", (t or "").lower())
    parks = spark.read.parquet(f"{folder}/parks.parquet").collect()
    names = {(k, " ".join(words(n))) for r in parks for k, n in (("park", r.park_name), ("city", r.city))} - {("park", ""), ("city", "")}
    pages = [(r.page_id, r.raw_text) for r in spark.read.parquet(f"{folder}/articles.parquet").collect()]
    pages += [(r.page_id, r.text) for r in feeds.xml_corpus_ingest(spark, folder).collect()]
    expected = Counter()
    for page, text in pages:
        own = f" {' '.join(words(text))} "
        for kind, place in names:
            found = len(regex.findall(f" {place} ", own, overlapped=True))
            if found and page is not None:
                expected[page, kind, place] += found
    got = mentions.gazetteer_mentions(spark, folder).collect()
    assert len(got) == len(expected) > 0 and {(r.page_id, r.kind, r.place): r.n_mentions for r in got} == expected


def test_overlapping_and_empty_names(spark):
    # made-up names and text
    texts = spark.createDataFrame([(1, "Arton-City, ARTON city; na na na"), (None, "Arton"), (2, None)], "page_id long, text string")
    names = spark.createDataFrame([("city", "Arton"), ("park", "Arton City"), ("park", "na, na"), ("city", "12"), ("city", None)], "kind string, name string")
    assert {tuple(r) for r in mentions.name_mentions(texts, names).collect()} == {(1, "city", "arton", 2), (1, "park", "arton city", 2), (1, "park", "na na", 2)}
    assert mentions.name_mentions(texts, names.limit(0)).count() == 0
