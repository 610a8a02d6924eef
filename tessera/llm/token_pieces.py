"""Texts as distinct pieces that a byte-pair tokenizer encodes independently of each other.

No token of the supported tokenizers spans a single blank between two words, so each distinct word
of a batch needs to be encoded only once.  Texts with other runs of white space at a blank stay one
piece, which keeps the result that of the whole text.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.word_batches import split_words


REMEMBERED = 500_000  # strings whose ids an encoder keeps for the next texts; more only costs memory
# a capital dotted I is lower-cased to a letter and a mark, which may join what follows
CUTS = re.compile(r"(?<=[^\W\d_\u0130])(?=[.,])|(?<=[.,])(?=\n)")
#: Encoded whole and in pieces, this text shows whether a tokenizer file allows the cuts made here.
PROBE = "One, two. Three's a crowd,\nof. 12 4.5 \u00c9t\u00e9, \u6f22\u5b57 end."


def split_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(strings, codes, starts): text i is ``strings[c] for c in codes[starts[i]:starts[i + 1]]``, joined.

    A string may be listed more than once.
    """
    words = split_words(texts, lambda t: pc.split_pattern(t, " "))
    n, codes, starts = len(words.vocabulary), words.codes.astype(np.int64), words.starts
    if not len(words):
        return [], codes, starts
    own = pa.array(words.vocabulary, pa.string())
    inner = pc.binary_length(pc.utf8_trim_whitespace(own)).to_numpy()
    loose = (inner == 0) | (inner < pc.binary_length(own).to_numpy())
    whole = np.flatnonzero(words.per_text(loose[codes].astype(np.int64)))
    first = np.zeros(len(codes), dtype=bool)
    first[starts[:-1]] = True
    opening, places = np.unique(codes[first], return_inverse=True)
    codes[first] = n + places
    keep = np.ones(len(codes), dtype=bool)
    for place, i in enumerate(whole):
        keep[starts[i] + 1:starts[i + 1]] = False
        codes[starts[i]] = n + len(opening) + place
    strings = [*(" " + w for w in words.vocabulary), *(words.vocabulary[c] for c in opening), *(texts[int(i)].as_py() or "" for i in whole)]
    counts = np.add.reduceat(keep.astype(np.int64), starts[:-1])
    return _without_punctuation(strings, codes[keep], np.r_[0, np.cumsum(counts)])


def _without_punctuation(strings: list[str], codes: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The same pieces, cut where a stop or comma follows a word, which leaves far fewer distinct ones.

    Strings that no code uses are dropped.
    """
    used = np.bincount(codes, minlength=len(strings)) > 0
    parts: list[str] = []
    sizes = np.zeros(len(strings), dtype=np.int64)
    for i in np.flatnonzero(used).tolist():
        string = strings[i]
        if "," in string or "." in string:
            cut = CUTS.split(string)
            sizes[i] = len(cut)
            parts += cut
        else:
            parts.append(string)
    sizes[used & (sizes == 0)] = 1
    begins = np.cumsum(sizes) - sizes
    length = sizes[codes]
    ends = np.cumsum(length)
    places = np.repeat(begins[codes] - (ends - length), length) + np.arange(ends[-1])
    return parts, places, np.r_[0, ends][starts]


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Token ids of many texts by a tokenizer file of the tokenizers library, without added special tokens.

    Files whose tokens may span the blanks or stops at which texts are cut are refused.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        strings, codes, _ = split_pieces(pa.array([PROBE]))
        if [i for c in codes for i in ids(strings[c])] != ids(PROBE):
            raise ValueError(f"{path} is a tokenizer whose tokens span words")
        normalizer = self.tokenizer.normalizer
        self.ignores_case = bool(normalizer) and normalizer.normalize_str("AZ") == "az"
        self._forget()

    def _forget(self) -> None:
        """Start anew with the strings whose ids are known from earlier texts."""
        self.places: defaultdict[str, int] = defaultdict(count().__next__)  # numbers a string when it is first looked up
        self.sizes, self.ids = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint32)]

    def encode(self, texts: pa.Array, end_id: int, at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the texts with ``end_id`` after each, as (ids, how many each text has), a bounded number at a time."""
        strings, codes, starts = split_pieces(texts)
        if len(self.places) > REMEMBERED:
            self._forget()
        places, before = self.places, len(self.places)
        if self.ignores_case:
            strings = [s.lower() if s.isascii() and s[1:].isalpha() else s for s in strings]
        plain = np.fromiter(map(places.__getitem__, strings), dtype=np.int64, count=len(strings))
        codes = plain[codes] if len(codes) else codes
        new = list(islice(places, before, None))
        for i in range(0, len(new), 5_000):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(new[i:i + 5_000], add_special_tokens=False)]
            self.sizes.append(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
            self.ids.append(np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(self.sizes[-1].sum())))
        self.sizes, self.ids = [np.concatenate(self.sizes)], [np.concatenate(self.ids)]
        size, known = self.sizes[0], np.append(self.ids[0], np.uint32(end_id))
        begins = np.r_[0, np.cumsum(size)]  # the last is where the end id lies
        tokens = np.r_[0, np.cumsum(size[codes])][starts]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(tokens, tokens[first] + at_once, side="right")) - 1)
            own = np.insert(codes[starts[first]:starts[last]], starts[first + 1:last + 1] - starts[first], len(size))
            length = np.r_[size, 1][own]
            before = np.cumsum(length) - length
            yield known[np.repeat(begins[own] - before, length) + np.arange(length.sum())], np.diff(tokens[first:last + 1]) + 1
            first = last


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a file, which each Python worker makes once and keeps, with the pieces it knows, for its next tasks."""
    return PieceEncoder(path)
