"""Near-copies, filters and token operators against brute force, the tokenizers library and held-out labels."""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import mixing, packing, quality, simhash, token_counts, token_files, toxicity
from tessera.llm.jobs import document_quality, document_toxicity

DOCS = "doc_id long, text string, source string, n_chars long"
# Made-up texts with odd white space, control strings, accents and repeats.
ODD = ["", None, " ", "  a", "a   b c", "x\n\n  y", "end.\n\nNext, one", "<|endoftext|>", "a<|endoftext|> b", "aaaaaaaaaaa", "don't we'll", "漢字 é",
       "word " * 3000, "\t tab\r\n", "a,b.c", "Same text here", "Same text here"]


def docs(spark, texts=ODD):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)], DOCS).repartition(3)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("abcdefgh", k=400)) for _ in range(6)]
    texts = [*ODD, *base, *(t + " z" for t in base), *(t.replace("a b c", "a b h", 1) for t in base)]
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicate_groups(docs(spark, texts)).collect()}

    def by_bits(text):
        w = (text or "").lower().encode().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))

    prints = [by_bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints) if bin(p ^ q).count("1") <= 2) for p in prints]
    assert {i: (p & 2**64 - 1, c) for i, (p, c) in got.items()} == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_one_row_of_each_group_stays(spark):
    rows = docs(spark).withColumn("group", F.lit("own"))
    kept = simhash.keep_one_per_group(rows)
    assert kept.columns == rows.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 15 in ids and 16 not in ids
    assert simhash.keep_one_per_group(rows.limit(0)).count() == 0


def test_disguised_words_are_restored(spark):
    model = toxicity.character_model(spark.createDataFrame([("you are an idiot and a moron " * 20,)], "text string"))
    assert [toxicity.restore(w, model) for w in ("1d10t", "m0r0n", "idiooooot", "i d i o t", "i.d.i.o.t")] == ["idiot", "moron", "idiot", "idiot", "idiot"]


def test_texts_with_only_disguised_insults_score_as_toxic(spark):
    # Made-up texts and labels.
    rng = random.Random(4)
    plain = "the garden has a well and his hat is on the old table as we said this morning at dinner".split()
    insults = ["idiot", "moron", "ass", "shit"]
    texts = [" ".join([*rng.choices(plain, k=20), *([insults[i // 4 % 4]] if i % 4 == 0 else []), *rng.choices(plain, k=5)]) for i in range(800)]
    rows = docs(spark, texts)
    model = toxicity.fit_toxicity(rows, spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(800)], "doc_id long, quality int, toxic int"))
    disguised = ["mo-ron", "idi.ot", "mmoorroonn", "a$$", "a$$!", "@ss", "sh!+", "$hit", "!diot", "i d ! o t", "i d i o t!", "m0r0n"]
    clean = ["well-said", "hat!", "$455", "| 5 |", "dinner..."]
    scored = spark.createDataFrame([(w, f"the old {w} is on the table") for w in disguised + clean], "word string, text string")
    scores = {r.word: r.score for r in scored.select("word", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()}
    assert [w for w in disguised if scores[w] < 0.5] == [] and [w for w in clean if scores[w] >= 0.5] == []


@pytest.mark.parametrize("job, label, least", [(document_toxicity, "toxic", 0.75), (document_quality, "quality", 0.85)])
def test_held_out_ranking(spark, root, job, label, least):
    labels = spark.read.parquet(f"{root}/sf0.01/labels.parquet")
    rows = job(spark, f"{root}/sf0.01").join(labels, "doc_id").filter("held_out").select("score", label).collect()
    good, bad = ([r.score for r in rows if r[label] == y] for y in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > least


def test_scores_of_odd_rows_and_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = docs(spark)
    scores = rows.select(toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(rows, none)).alias("t"),
                         quality.quality_score(F.col("text"), F.col("n_chars"), quality.fit_quality(rows, none)).alias("q")).collect()
    assert {(r.t, r.q) for r in scores} == {(0.5, 0.5)}


def test_token_counts_files_and_packing_equal_the_library(spark):
    byte = Tokenizer.from_file(path("byte_bpe_50k.json"))
    want = [byte.encode(t or "", add_special_tokens=False).ids for t in ODD]
    counted = token_counts.with_token_counts(docs(spark), path("byte_bpe_50k.json"), 10).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in counted} == {i: (len(x), len(x) > 10) for i, x in enumerate(want)}

    files = token_files.write_token_files(docs(spark), path("byte_bpe_50k.json"), end_id=2)
    read = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(files).collect()}
    starts = np.r_[0, np.cumsum([len(x) + 1 for x in want])]
    assert read == {i: (starts[i], [*x, 2]) for i, x in enumerate(want)}
    first = token_files.read_token_files(files, places=[0]).collect()
    assert 0 < len(first) <= files.count() and all(read[r.doc_id][0] == r.start for r in first)

    word = Tokenizer.from_file(path("word_bpe_49k.json"))
    pieces = packing.tokenized_pieces(docs(spark), path("word_bpe_49k.json"), end_id=2, capacity=64)
    placed = packing.assign_sequences(pieces.drop("ids"), 64)
    ids = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u4").tolist() for r in pieces.collect()}
    for i, text in enumerate(ODD):
        assert sum((ids[k] for k in sorted(k for k in ids if k[0] == i)), []) == word.encode(text or "", add_special_tokens=False).ids + [2]
    assert all(zlib.crc32(np.array(ids[r.doc_id, r.start], "<u4").tobytes()) == r.ids_crc32 for r in placed.collect())
    for r in packing.packed_sequences(placed, pieces).collect():
        assert r.n_tokens <= 64 and np.frombuffer(r.ids, "<u4").tolist() == sum((ids[p.doc_id, p.start] for p in r.pieces), [])


def test_packs_hold_every_piece_once_without_overlap():
    rng = random.Random(2)
    histogram = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), 60)}
    used = {}
    for length, first, count, sequence, offset in packing.pack_lengths(histogram, 100):
        for i in range(count):
            used.setdefault(sequence + i, []).append((offset, length, first + i))
    assert sorted((n, k) for s in used.values() for _, n, k in s) == sorted((n, k) for n, c in histogram.items() for k in range(c))
    for pieces in used.values():
        ends = np.cumsum([0, *(n for _, n, _ in sorted(pieces))])
        assert [o for o, _, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 100


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, " ".join("w" * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(300)], DOCS)
    stored = mixing.shuffled_rows(rows).checkpoint()
    targets = mixing.source_targets(stored, [5, 2, 1], 1.5, 2).checkpoint()
    taken = mixing.mix(stored, targets, block_words=50).groupBy("_row").agg(F.sum("words").alias("taken"))
    result = stored.join(taken, "_row", "left").fillna(0, ["taken"]).join(targets, "_source").collect()
    assert all(r.taken <= 2 * r._size for r in result)
    for source in {r._source for r in result}:
        own = [r for r in result if r._source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
    assert abs(sum(r.target for r in targets.collect()) - 1.5 * sum(r._size for r in result)) < 1
    assert set(mixing.mixed_documents(rows, [5, 2, 1], 1.5, 2).columns) == set(rows.columns)


def test_columns_with_helper_names_come_back_unchanged(spark):
    own = {"_id": 7, "_text": "t", "_row": 8, "_size": "s", "_source": 9, "_shuffle": "x", "slot": 3, "group": 4}
    rows = docs(spark, ["a b c d e f", "g h i j k l", "a b c d e f"]).withColumns({name: F.lit(value) for name, value in own.items()})
    for kept in (simhash.keep_one_per_group(rows), mixing.mixed_documents(rows, [5, 2, 1], total=1.5, most=2)):
        assert kept.columns == rows.columns
        assert {tuple(r[name] for name in own) for r in kept.collect()} == {tuple(own.values())}


def test_mix_is_written_in_its_order(spark):
    texts = [("a", "x " * 50)] * 300 + [("b", "y " * 50)] * 300
    rows = spark.createDataFrame([(i, t, s, 100) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    order = [r.source for r in mixing.mixed_documents(rows, [1, 1], total=1.0, most=2, block_words=100).collect()]
    assert len(order) == 600 and all(30 <= order[i:i + 100].count("a") <= 70 for i in range(0, 600, 100))
