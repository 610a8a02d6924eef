"""Document fingerprints by one-permutation MinHash, with native column functions only.

Every shingle is hashed once.  The top bits of the hash choose a bin and each bin keeps its smallest
hash.  An empty bin borrows from a filled one that a hash of both bin numbers picks, the same for all
documents (optimal densification).  Of every bin only the low-order bits are stored; equal bits by
chance are taken out of the likeness again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BITS = 128, 8
LANES = 64 // BITS


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Sorted hashes of all runs of ``words`` words, ended by ASCII white space; a shorter text is one run."""
    hashes = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return F.sort_array(_let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.when(F.size(h) == 0, 0).otherwise(F.greatest(F.size(h) - (words - 1), F.lit(1)))),
        lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, words))))))


def fingerprint(text: Column, words: int = 5) -> Column:
    """Packed fingerprint of a text: ``BINS`` values of ``BITS`` bits in an array of 64-bit integers.

    Equal texts have equal fingerprints.  Null, empty and blank texts share one in which all bits are 0.
    """
    shift = 64 - (BINS - 1).bit_length()
    bin_of = lambda h: F.shiftright(h, shift) + F.lit(BINS // 2)
    smallest = lambda hashes: F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))

    def dense(kept: Column) -> Column:
        bins = F.transform(kept, bin_of)
        own = lambda filled, b: F.array_position(filled, b).cast("int")
        borrowed = lambda filled, b: F.array_min(F.transform(filled, lambda f, i: F.struct(F.xxhash64(b, f), i.alias("i"))))["i"] + 1
        return _let(bins, lambda filled: F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
            lambda b: F.element_at(kept, F.when(F.array_contains(filled, b), own(filled, b)).otherwise(borrowed(filled, b))).bitwiseAND(F.lit(2**BITS - 1))))

    def packed(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // LANES - 1)), lambda k: F.aggregate(
            F.slice(values, k * LANES + 1, F.lit(LANES)), F.lit(0).cast("long"), lambda a, v: F.shiftleft(a, BITS).bitwiseOR(v)))

    return _let(_let(shingle_hashes(text, words), smallest), lambda kept: F.when(
        F.size(kept) > 0, _let(dense(kept), packed)).otherwise(F.array_repeat(F.lit(0).cast("long"), BINS // LANES)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, 0 to 1."""
    def differing(x: Column) -> Column:
        for step in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda n, d: n + d)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - unequal / BINS - chance) / (1 - chance))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
