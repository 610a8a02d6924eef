"""Passages of test sets found in documents by a Wu-Manber search over words.

Every run of ten consecutive words of a test item is a pattern.  A table over pairs of adjacent words
tells how far the search may move on: a pair that no pattern holds lets it skip nine words at once.
Where a pair ends some pattern, the patterns with this last and the right first pair are compared
word by word.  All texts of a batch are searched at the same time, each step moving every one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.names import unused
from tessera.llm.word_batches import slices
from tessera.sources.tables import stored

#: What a byte of UTF-8 text counts as: digits, lower-cased letters and all beyond ASCII are parts of words.
WORD_BYTES = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], dtype=np.uint8)
FOUND = "struct<n_words: long, hits: array<struct<start: long, end: long>>, items: array<string>>"
STRETCH = 512


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and where each text's words start in it."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    plain = WORD_BYTES[np.frombuffer(data, dtype=np.uint8)] if data else np.zeros(0, dtype=np.uint8)
    blank = pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain), offset=texts.offset)
    parts = pc.ascii_split_whitespace(blank)
    words, starts = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at an end leaves an empty word
    kept = np.concatenate([[0], np.cumsum(real)])
    return words.filter(pa.array(real)), kept[starts - starts[0]]


@dataclass
class Patterns:
    """Distinct word runs of one length, given as codes of words, sorted by their bucket."""

    runs: np.ndarray
    items: np.ndarray  # item of each (run, item) pair, in the order of the runs
    items_from: np.ndarray
    shifts: np.ndarray
    buckets: np.ndarray

    @property
    def length(self) -> int:
        return self.runs.shape[1]

    def pair(self, codes: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place in the shift table of the pair of words that ends at ``end``; of the word itself if runs have one word."""
        before = codes[end - 1] if self.length > 1 else 0
        return (before * 1_000_003 + codes[end]) % len(self.shifts)

    def bucket(self, codes: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the last and the first pair of a run that ends at ``end``."""
        first = end - self.length + min(2, self.length)
        return self.pair(codes, end) * len(self.shifts) + self.pair(codes, first)

    @classmethod
    def of(cls, runs: np.ndarray, items: np.ndarray) -> Patterns:
        runs, of_run = np.unique(runs, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([of_run.ravel(), items], axis=1), axis=0)
        n, length = runs.shape
        made = cls(runs, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(n + 1)),
                   np.full(1 << max(12, (4 * n * length).bit_length()), max(1, length - 1), dtype=np.int64), np.zeros(0))
        flat, starts = runs.ravel(), np.arange(n) * length
        for last in range(min(1, length - 1), length):
            np.minimum.at(made.shifts, made.pair(flat, starts + last), length - 1 - last)
        made.buckets = made.bucket(flat, starts + length - 1)
        order = np.argsort(made.buckets, kind="stable")
        sizes = np.diff(made.items_from)[order]
        made.items = made.items[ranges(made.items_from[:-1][order], sizes)]
        made.items_from = np.concatenate([[0], np.cumsum(sizes)])
        made.runs, made.buckets = runs[order], made.buckets[order]
        return made

    def occurrences(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of all runs in ``codes``; texts begin at ``starts`` and no run crosses them."""
        # long texts are cut into stretches, each searching the runs that end in it
        pieces = -(-np.diff(starts) // STRETCH)
        nth = ranges(np.zeros(len(pieces), dtype=np.int64), pieces)
        text = np.repeat(np.arange(len(pieces)), pieces)
        at = starts[text] + np.maximum(nth * STRETCH, self.length - 1)
        until = np.minimum(starts[text] + (nth + 1) * STRETCH, starts[text + 1])
        ends = [np.zeros(0, dtype=np.int64)]
        while True:
            inside = at < until
            at, until = at[inside], until[inside]
            if not len(at):
                break
            shift = self.shifts[self.pair(codes, at)]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        end = np.concatenate(ends)
        bucket = self.bucket(codes, end)
        low, high = np.searchsorted(self.buckets, bucket), np.searchsorted(self.buckets, bucket, "right")
        begin, run = np.repeat(end, high - low) - self.length + 1, ranges(low, high - low)
        for i in range(self.length):
            same = codes[begin + i] == self.runs[run, i]
            begin, run = begin[same], run[same]
        return begin, run


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers first[0], first[0] + 1, ... (sizes[0] of them), then those from first[1], and so on."""
    upto = np.cumsum(sizes)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(first - upto + sizes, sizes)


class ItemSet:
    """Patterns of a set of items, ready to be searched in batches of texts."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int) -> None:
        words, starts = words_of(pa.array(texts, pa.string()))
        numbered = words.dictionary_encode()
        self.ids, self.vocabulary = np.array(ids, dtype=object), numbered.dictionary
        codes, sizes = numbered.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(starts)
        self.patterns = []
        for length in np.unique(np.minimum(sizes[sizes > 0], window)):
            own = np.flatnonzero((sizes == length) | ((sizes > window) & (length == window)))
            n = sizes[own] - length + 1
            first = ranges(starts[own], n)
            self.patterns.append(Patterns.of(codes[first[:, None] + np.arange(length)], np.repeat(own, n)))

    def search(self, texts: pa.Array) -> pa.Array:
        """Words, ranges of words found in items, and the ids of these items, for each text."""
        words, starts = words_of(texts)
        numbered = words.dictionary_encode()
        known = pc.fill_null(pc.index_in(numbered.dictionary, self.vocabulary), len(self.vocabulary)).to_numpy(zero_copy_only=False)
        codes = known.astype(np.int64)[numbered.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, dtype=np.int64)
        turns, found = np.zeros(len(codes) + 1, dtype=np.int64), [np.zeros((0, 2), dtype=np.int64)]
        for patterns in self.patterns:
            begin, run = patterns.occurrences(codes, starts)
            np.add.at(turns, begin, 1)
            np.add.at(turns, begin + patterns.length, -1)
            seen = np.unique(np.stack([np.searchsorted(starts, begin, "right") - 1, run], axis=1), axis=0)
            n = np.diff(patterns.items_from)[seen[:, 1]]
            items = patterns.items[ranges(patterns.items_from[seen[:, 1]], n)]
            found.append(np.unique(np.stack([np.repeat(seen[:, 0], n), items], axis=1), axis=0))
        hit = np.cumsum(turns)[:-1] > 0
        text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
        new = np.ones(len(codes), dtype=bool)
        new[1:] = (hit[1:] != hit[:-1]) | (text_of[1:] != text_of[:-1])
        edges = np.append(np.flatnonzero(new), len(codes))
        first, last = edges[:-1][hit[edges[:-1]]], edges[1:][hit[edges[:-1]]]
        owner = text_of[first]
        listed = lambda owners, values: pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32), values)
        spans = pa.StructArray.from_arrays([pa.array(first - starts[owner]), pa.array(last - starts[owner])], ["start", "end"])
        found = np.unique(np.concatenate(found), axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(starts)), listed(owner, spans), listed(found[:, 0], pa.array(self.ids[found[:, 1]], pa.string()))],
            ["n_words", "hits", "items"])


def _finder(tests: ItemSet, spark: SparkSession):
    shared = spark.sparkContext.broadcast(tests)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([shared.value.search(part) for (part,) in slices(batch)] or [shared.value.search(batch)])

    return find


def hit_words(hits: Column) -> Column:
    """Number of words in a list of ranges that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    longer = lambda state, r: F.struct(F.greatest(state["upto"], r["end"]).alias("upto"),
                                       (state["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(state["upto"], r["start"]))).alias("n"))
    return F.aggregate(F.array_sort(hits), start, longer, lambda state: state["n"])


def find_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                    window: int = 10, items_at_once: int = 20_000, out: str = "found") -> DataFrame:
    """``docs`` with the struct ``out`` (it replaces a column of that name): ``n_words``, ``hits`` (ranges of words, from 0, end exclusive) and ``items``.

    A word is in ``hits`` if it lies in a run of ``window`` words that also stands in an item; an item
    with fewer words counts as a whole.  ``items`` holds the ids, as text, of the items found.  Letters
    A-Z are lower-cased; everything in ASCII but letters and digits separates words.  Null and wordless
    texts, of documents or items, match nothing; items without an id are found under the id ''.

    At most ``items_at_once`` items are sent to the executors at a time; with more, the documents are
    read once for each such set.
    """
    spark = docs.sparkSession
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    sets = max(1, -(-rows.count() // items_at_once))
    parts = unused(docs, *[f"{out}_{i}" for i in range(sets)])
    found = docs
    for i, name in enumerate(parts):
        chosen = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(sets)) == i).toPandas()
        found = found.withColumn(name, _finder(ItemSet(list(chosen["id"]), list(chosen["text"]), window), spark)(F.col(text_col)))
        if sets > 1:
            found = stored(found, spark, "test-items-found")
    together = lambda field: F.flatten(F.array(*[F.col(name)[field] for name in parts]))
    merged = F.col(parts[0]) if sets == 1 else F.struct(
        F.col(parts[0])["n_words"].alias("n_words"), together("hits").alias("hits"), F.array_distinct(together("items")).alias("items"))
    return found.select(*[c for c in docs.columns if c.lower() != out.lower()], merged.alias(out))
