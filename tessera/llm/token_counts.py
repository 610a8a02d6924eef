"""Token counts of whole texts by merging all pre-tokens of a batch in step.

The distinct pre-tokens of a batch lie one after another in one array of symbols.  In each round
every pre-token applies its own lowest-ranked pair, wherever that pair occurs in it, until no pair
of any of them can be merged; the symbols left are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.token_pieces import split_pieces

# How byte-level tokenizers of this kind split text before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int32).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies: itself if printable, else 256 and up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """Merge ranks of a byte-level BPE file, to be looked up for whole arrays of symbol pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"] or model["end_of_word_suffix"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.of_byte = np.zeros(256, dtype=np.int64)
        for letter, byte in _byte_letters().items():
            self.of_byte[byte] = vocabulary[letter]
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) if special else r"(?!)")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], NO_PAIR)


def merged_lengths(table: MergeTable, words: list[bytes]) -> np.ndarray:
    """Tokens of each non-empty pre-token."""
    count = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    tokens = count.copy()
    symbol = table.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word, own = np.repeat(np.arange(len(words)), count), np.arange(len(words))
    last = np.r_[word[1:] != word[:-1], True] if len(word) else np.zeros(0, dtype=bool)
    rank = np.where(last, NO_PAIR, table.rank(symbol, np.r_[symbol[1:], 0]))
    while len(symbol):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        size = np.diff(np.r_[starts, len(symbol)])
        lowest = np.minimum.reduceat(rank, starts)
        open_ = lowest < NO_PAIR
        tokens[own] = size
        if not open_.all():  # words without a pair to merge are done
            stay = np.repeat(open_, size)
            symbol, rank, word, last = symbol[stay], rank[stay], word[stay], last[stay]
            own, size, lowest = own[open_], size[open_], lowest[open_]
            if not len(symbol):
                break
        hit = rank == np.repeat(lowest, size)
        at = np.flatnonzero(hit)
        run = np.r_[True, np.diff(at) != 1]  # of overlapping pairs, as in "aaa", every other one merges
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at = at[since % 2 == 0]
        symbol[at] = table.merged[rank[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbol), dtype=bool)
        keep[at + 1] = False
        moved = np.cumsum(keep) - 1
        symbol, rank, word, last = symbol[keep], rank[keep], word[keep], last[keep]
        at = moved[at]
        changed = np.unique(np.r_[at, at[at > 0] - 1])
        changed = changed[~last[changed]]
        rank[at] = NO_PAIR
        rank[changed] = table.rank(symbol[changed], symbol[changed + 1])
    return tokens


def token_lengths(table: MergeTable, texts: pa.Array, at_once: int = 100_000) -> np.ndarray:
    """Tokens of each text (null: none); strings of special tokens count as one token each."""
    strings, codes, starts = split_pieces(texts)
    distinct = pa.array(strings, pa.string()).dictionary_encode()
    strings, codes = distinct.dictionary.to_pylist(), distinct.indices.to_numpy()[codes]
    numbers: dict[str, int] = {}
    found, owner, length = [], [], np.zeros(len(strings), dtype=np.int64)
    for i, string in enumerate(strings):
        parts = [string]
        if table.special.search(string):
            length[i] = len(table.special.findall(string))
            parts = table.special.split(string)
        for part in parts:
            for word in PRE_TOKENS.findall(part):
                found.append(numbers.setdefault(word, len(numbers)))
                owner.append(i)
    words = [w.encode("utf-8", "surrogatepass") for w in numbers]
    sizes = np.concatenate([np.zeros(0, np.int64), *(merged_lengths(table, words[i:i + at_once]) for i in range(0, len(words), at_once))])
    np.add.at(length, np.array(owner, dtype=np.int64), sizes[np.array(found, dtype=np.int64)])
    return np.add.reduceat(length[codes], starts[:-1]) if len(texts) else np.zeros(0, dtype=np.int64)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text under a byte-level BPE tokenizer file; a null or empty text has none."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = MergeTable(tokenizer_path)
        for texts in batches:
            yield pa.array(token_lengths(table, texts), pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(F.col(text_col), tokenizer_path)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
