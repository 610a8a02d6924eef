"""Decoding, scores, schedules, packs and fingerprints against versions that try or add up everything."""

import bisect
import itertools
import random
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import minhash, mixing, packing, quality, toxicity


@pytest.mark.parametrize("shorten", [False, True])
def test_decoder_finds_the_cheapest_of_all_readings(spark, shorten):
    model = toxicity.character_model(spark.createDataFrame([("the idiot sold a list of bells to all lost moles " * 9,)], "text string"))

    def cost(parts):
        letters = [0, 0, *(toxicity._symbol(ord(c)) for text, _ in parts for c in text), 0]
        return sum(price for _, price in parts) - sum(float(model[triple]) for triple in zip(letters, letters[1:], letters[2:]))

    for word in ("1d10t", "be11s", "m.o.1.e", "looost", "a|l", "5o1d", "l i s t", "bb-ee"):
        choices = list(itertools.product(*toxicity._readings(word, shorten)))
        cheapest = min(map(cost, choices))
        likeliest = {"".join(text for text, _ in parts).strip() for parts in choices if cost(parts) < cheapest + 1e-6}
        assert toxicity.restore(word, model, shorten) in likeliest


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    d, n = 3, 40
    fm = quality.FactorisationMachine(rng.normal(size=d), rng.uniform(1, 2, d), 0.3, rng.normal(size=d + quality.BINS),
                                      rng.normal(0, 0.3, (d + quality.BINS, quality.FACTORS)))
    statistics = rng.normal(size=(n, d))
    words = [np.sort(rng.choice(quality.BINS, rng.integers(0, 12), replace=False)) for _ in range(n)]
    got = fm.probability(statistics, np.repeat(np.arange(n), [len(w) for w in words]), np.concatenate(words))
    for i, own in enumerate(words):
        x = {**dict(enumerate(fm.scaled(statistics)[i])), **{d + b: 1 / len(own) ** 0.5 for b in own}}
        z = fm.bias + sum(fm.linear[j] * v for j, v in x.items())
        z += sum(x[j] * x[k] * (fm.factors[j] @ fm.factors[k]) for j, k in itertools.combinations(x, 2))
        assert got[i] == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-9)


def test_schedule_equals_a_loop_over_its_slots(spark):
    targets = {"": 900.0, "=a": 5000.0, "=b": 0.0, "=c": 2100.0, "=d": 0.5}
    rows = spark.createDataFrame(list(targets.items()), "_source string, target double")
    got = {r.slot: (r._source, r.turn) for r in mixing.schedule(rows, block_words=10).filter("_source != '=d'").collect()}
    total, turns, want = sum(targets.values()), dict.fromkeys(targets, 0), {}
    for slot in range(int(-(-total // 10))):
        place = (slot + 0.5) * mixing.GOLDEN % 1 * total
        source = next(s for s, upto in zip(targets, itertools.accumulate(targets.values())) if place < upto)
        if source != "=d":
            want[slot] = (source, turns[source])
            turns[source] += 1
    assert got == want and mixing.schedule(rows, block_words=10).filter("_source = '=d'").count() == 1


@pytest.mark.parametrize("histogram", [{n: 3 + n % 7 for n in range(5, 4096, 4)}, {4096: 300} | {n: 1 + 3000 // n for n in range(20, 4096)}])
def test_packs_are_as_full_as_those_of_best_fit(histogram):
    runs = packing.pack_lengths(histogram, 4096)
    rooms = []
    for length in sorted((n for n, count in histogram.items() for _ in range(count)), reverse=True):
        tightest = bisect.bisect_left(rooms, length)
        room = rooms.pop(tightest) if tightest < len(rooms) else 4096
        if room > length:
            bisect.insort(rooms, room - length)
        else:
            rooms.insert(0, 0)
    assert (runs[:, 3] + runs[:, 2]).max() <= 1.01 * len(rooms)


def test_fingerprints_equal_a_plain_version(spark):
    def signed(value):
        return value - 2**64 if value >= 2**63 else value

    def chained(values):
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest(v if isinstance(v, bytes) else struct.pack("<q", v), seed)
        return signed(seed)

    def plain(text):
        words = [chained([w.encode()]) for w in (text or "").split(" ") if w]
        kept = {}
        for i in range(max(1, len(words) - 4) if words else 0):
            h = chained(words[i:i + 5])
            kept[(h >> 57) + 64] = min(h, kept.get((h >> 57) + 64, h))
        if not kept:
            return "0" * 2 * minhash.BINS
        return "".join(f"{kept[b if b in kept else min(kept, key=lambda f: chained([b, f]))] & 255:02x}" for b in range(minhash.BINS))

    rng = random.Random(7)
    texts = [None, "", "  ", "one", "one two  three", *(" ".join(rng.choices("abcdefghij", k=k)) for k in (5, 6, 40, 700))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in rows.select(minhash.as_text(minhash.fingerprint(F.col("text")))).collect()]
    assert got == [plain(t) for t in texts]
