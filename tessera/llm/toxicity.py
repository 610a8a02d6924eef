"""Toxicity scores that see through disguised spelling.

A writer's word reaches the page through a noisy channel that swaps letters for look-alike digits
and symbols, repeats letters and puts separators between them.  Every suspicious word becomes a
lattice of the letters it may stand for; a Viterbi search under a character model of the corpus
picks the likeliest reading, and the restored words are then scored by what labelled documents
show about their stems.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import training_rows
from tessera.llm.word_batches import slices, split_words

# Letters that a digit or symbol may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…¡¿"
# Punctuation that stands for no letter.
MARKS = "".join(c for c in PUNCTUATION if c not in LOOK_ALIKES)
SUSPICIOUS = re.compile(r"[0-9@$!|+.\-_*]|(.)\1", re.S)
DOUBLED = re.compile(r"(.)\1", re.S)
SEPARATOR_RUN = re.compile(r"[ .\-_*]+")
NUMBER = re.compile(r"\d[\d.,:/\-]*")
SYMBOL_RUN = re.compile(r"([@$!|+])\1*")
# Costs (negative log-probabilities) of the channel's changes.
SWAPPED, REPEATED, SEPARATED, BOUNDARY = 1.0, 0.5, 0.5, 3.0

SYMBOLS = 64
STEMS = (4, 5, 6)
TOP = 3


@cache
def _symbol(point: int) -> int:
    char = chr(point).lower()[:1]
    return ord(char) - 96 if "a" <= char <= "z" else 27 + ord(char) % 37 if char.isalpha() else 0


_SYMBOL_OF = np.array([_symbol(p) for p in range(0x530)], dtype=np.int32)


def symbols(text: str) -> np.ndarray:
    """Number of each character in the model's alphabet: 1-26 for a-z, 0 for anything but a letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    far = points >= len(_SYMBOL_OF)
    return np.where(far, 27 + points % 37, _SYMBOL_OF[np.where(far, 0, points)]).astype(np.int32)


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log P(third | first two) over the character triples of all texts, as a cube of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(SYMBOLS**3, dtype=np.int64)
            texts = batch.column(0)
            for start in range(0, len(texts), 500):
                s = symbols("  ".join(["", *(t.as_py() or "" for t in texts[start:start + 500]), ""]))
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    cube = np.zeros(SYMBOLS**3)
    for row in docs.select(text_col).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        cube[row.triple] = row.n
    cube = cube.reshape((SYMBOLS,) * 3)
    pairs = cube.sum(axis=0) + 0.1
    backed_off = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((cube + 5 * backed_off) / (cube.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


def _readings(word: str, shorten: bool) -> Iterator[list[tuple[str, float]]]:
    """For each run of equal characters, what it may stand for and at which cost.

    A run of two may stand for one letter only if ``shorten`` is set; a longer one always may.
    """
    for run in re.finditer(r"(.)\1*", word, re.S):
        char, n = run[1], len(run[0])
        if char in SEPARATORS:
            yield [("", SEPARATED * n), (" ", BOUNDARY)]
            continue
        letters = [(c, SWAPPED * n) for c in LOOK_ALIKES.get(char, "")] or [(char, 0.0)]
        yield [(c * k, cost + REPEATED * (n - k)) for c, cost in letters for k in range(1 if n > 2 or shorten else n, min(n, 2) + 1)]


def restore(word: str, model: np.ndarray, shorten: bool = False) -> str:
    """The likeliest plain spelling of a lower-case word or of letters with separators between them."""
    best = {(0, 0): (0.0, "")}
    for options in [*_readings(word, shorten), [(" ", 0.0)]]:
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (first, second), (cost, text) in best.items():
            for letters, price in options:
                a, b, total = first, second, cost + price
                for c in letters:
                    s = _symbol(ord(c))
                    total -= model.item(a, b, s)
                    a, b = b, s
                if (a, b) not in reached or total < reached[a, b][0]:
                    reached[a, b] = (total, text + letters)
        best = reached
    return min(best.values())[1].strip()


def stems(word: str) -> set[str]:
    return {word, *(word[:n] for n in STEMS if len(word) > n)}


def spellings(word: str, model: np.ndarray) -> list[str]:
    """Plain words that a lower-case word, or letters with separators between them, may stand for.

    Symbols at either end are read as letters and also left out, since "a$$" ends in letters and
    "great!" does not; parts between separators are read joined as well, and doubled letters as two
    and as one.  Numbers stand for themselves.
    """
    core = word.strip(PUNCTUATION)
    if not SUSPICIOUS.search(word) or NUMBER.fullmatch(core):
        return [core]
    start = word.find(core)
    end = start + len(core)
    # Readings with more symbols at the end than the longest stem has letters share all their stems.
    ends = [end, *(run.end() for run in islice(SYMBOL_RUN.finditer(word, end), STEMS[-1]))]
    found = {core}
    for part in {word[a:b] for a in (0, start) for b in ends}:
        for letters in {part, SEPARATOR_RUN.sub("", part)}:
            plain, pairs = letters.isalpha(), len(DOUBLED.findall(letters))
            found.update([letters] if plain else restore(letters, model).split())
            if pairs:
                found.update([DOUBLED.sub(r"\1", letters)] if plain and pairs == 1 else restore(letters, model, shorten=True).split())
    return list(found)


def read_words(texts: pa.Array, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Distinct (text, reading) pairs of a batch, and the restored words of each reading.

    A reading is one distinct word of the batch, or a run of at least three single letters or
    look-alikes that stand apart, read as a whole.
    """
    words = split_words(texts)
    plain = [w.lower().strip(MARKS) for w in words.vocabulary]
    text_of, codes = words.text_of_word(), words.codes.astype(np.int64)
    single = np.fromiter((len(w.strip(PUNCTUATION) or w) == 1 for w in plain), dtype=bool, count=len(plain))[codes]
    follows = np.r_[False, single[:-1] & (text_of[1:] == text_of[:-1])] if len(codes) else single
    starts = np.flatnonzero(single & ~follows)
    ends = np.flatnonzero(single & ~np.r_[(single & follows)[1:], False]) + 1
    long = ends - starts > 2
    runs = {}
    extra = [(text_of[a], runs.setdefault(" ".join(plain[c] for c in codes[a:b]), len(plain) + len(runs)))
             for a, b in zip(starts[long], ends[long])]
    readings = [spellings(w, characters) for w in [*plain, *runs]]
    pairs = np.r_[text_of * len(readings) + codes, np.array([t * len(readings) + c for t, c in extra], dtype=np.int64)]
    pairs = np.unique(pairs)
    return pairs // len(readings), pairs % len(readings), readings


def _stem_counts(rows: DataFrame, characters: np.ndarray) -> DataFrame:
    """(stem, half, label, n): in how many training texts of each half and label a stem occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, codes, readings = read_words(batch.column("text"), characters)
            numbers: dict[str, int] = {}
            of = [np.array([numbers.setdefault(s, len(numbers)) for s in set().union(*map(stems, r))], dtype=np.int64) for r in readings]
            sizes = np.array([len(x) for x in of], dtype=np.int64)[codes]
            found = np.unique(np.repeat(texts, sizes) * max(1, len(numbers)) + np.concatenate([np.zeros(0, np.int64), *(of[c] for c in codes)]))
            group = (batch.column("half").to_numpy() * 2 + batch.column("label").to_numpy())[found // max(1, len(numbers))]
            keys, n = np.unique(found % max(1, len(numbers)) * 4 + group, return_counts=True)
            names = pa.array(list(numbers), pa.string())
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(keys // 4)), pa.array(keys // 2 % 2), pa.array(keys % 2), pa.array(n)], names=["stem", "half", "label", "n"])

    return rows.select("text", "half", "label").mapInArrow(count, "stem string, half long, label long, n long")


def _weight(toxic: float, n: float, base: float) -> float:
    """Log-ratio of the share of toxic texts among those with a stem, at its cautious end, to the usual share."""
    if toxic < 3:
        return 0.0
    z, share = 2.5, toxic / n
    low = (share + z * z / (2 * n) - z * math.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    return max(0.0, math.log(low / base) if low > 0 else 0.0)


def evidence(texts: pa.Array, characters: np.ndarray, weights: dict[str, float]) -> np.ndarray:
    """For each text the strongest words' weights, strongest first, then log(1 + how many words have one)."""
    text_of, codes, readings = read_words(texts, characters)
    heads = {s[:STEMS[0]] for s in weights}
    weight = np.array([max((weights.get(s, 0.0) for w in r if w[:STEMS[0]] in heads for s in stems(w)), default=0.0) for r in readings])[codes]
    told = weight > 0
    text_of, weight = text_of[told], weight[told]
    order = np.lexsort((-weight, text_of))
    text_of, weight = text_of[order], weight[order]
    first = np.searchsorted(text_of, np.arange(len(texts)))
    rank = np.arange(len(text_of)) - first[text_of]
    out = np.zeros((len(texts), TOP + 1))
    top = rank < TOP
    out[text_of[top], rank[top]] = weight[top]
    out[:, TOP] = np.log1p(np.bincount(text_of, minlength=len(texts)))
    return out


@dataclass
class ToxicityModel:
    """The character model, the weight of each telling stem, and a logistic scale (bias first)."""

    characters: np.ndarray
    stems: dict[str, float]
    scale: np.ndarray


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the first weight is the bias."""
    x = np.c_[np.ones(len(x)), x]
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6, *[0.1] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", folds: int = 4, held_out: int = 2,
                 sample: int = 10_000) -> ToxicityModel:
    """Learn from about ``sample`` labelled documents outside the held-out fold.

    The character model covers every text.  Stems are counted in two halves of the sample, and each
    half sets the logistic scale with the weights that the other half gives, so that stems which
    only happen to occur in toxic texts do not mislead it.  Without labelled rows every score is 0.5.
    """
    characters = character_model(docs)
    rows = training_rows(docs, labels, "toxic", id_col, folds, held_out, sample).select(
        id_col, "text", "label", F.pmod(F.xxhash64(F.lit("half"), id_col), F.lit(2)).alias("half"))
    size = {(r.half, r.label): r.n for r in rows.groupBy("half", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = _stem_counts(rows, characters).groupBy("stem").agg(*[
        F.sum(F.when((F.col("half") == h) & (F.col("label") == t), F.col("n")).otherwise(0)).alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1)])
    found = counts.filter((F.col("n01") + F.col("n11") >= 3)).collect()
    every: list[dict[str, float]] = []
    for halves in ((1,), (0,), (0, 1)):  # what half 0 is scored with, what half 1 is scored with, the final weights
        total = sum(size.get((h, t), 0) for h in halves for t in (0, 1))
        base = sum(size.get((h, 1), 0) for h in halves) / max(1, total)
        weights = {r.stem: _weight(k, k + sum(r[f"n{h}0"] for h in halves), base) for r in found if (k := sum(r[f"n{h}1"] for h in halves))}
        every.append({s: w for s, w in weights.items() if w > 0.5})
    if not size:
        return ToxicityModel(characters, {}, np.zeros(TOP + 2))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column("half").to_numpy()
            both = [evidence(batch.column("text"), characters, every[h]) for h in (0, 1)]
            x = np.where((half == 0)[:, None], *both)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column("label")], names=["x", "label"])

    seen = rows.select("text", "half", "label").mapInArrow(features, "x array<double>, label int").collect()
    return ToxicityModel(characters, every[2], _logistic(np.array([r.x for r in seen]), np.array([r.label for r in seen])))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic; a null or empty text scores like one without telling words."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.vstack([np.zeros((0, TOP + 1)), *(evidence(part, model.characters, model.stems) for part, in slices(texts))])
            yield pa.array(1 / (1 + np.exp(-np.clip(model.scale[0] + x @ model.scale[1:], -30, 30))))

    return score(text)
