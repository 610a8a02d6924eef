"""SimHash near-duplicates found through one-wildcard variants of fingerprint segments.

Two 64-bit fingerprints that differ in at most two bits, cut into two halves, agree in one half but
for at most one bit.  Every half is therefore indexed as it is and once per bit with that bit left
out; an equality join on these variants brings together all pairs within two bits, and the bit
count of their difference verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.names import unused
from tessera.operators.graph import connected_components
from tessera.sources.tables import stored

SEED = 42
HALF = 32
MAX_DISTANCE = 2


def simhash(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of one text: a bit is set if more than half the shingle hashes set it.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text with fewer words than a
    shingle counts as one shingle; a null, empty or blank text has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(run, SEED) for run in map(b" ".join, runs)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer; see :func:`simhash`."""
    @F.arrow_udf("long")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(t.as_py(), shingle) for t in batch], pa.int64())

    return of_batches(text.cast("binary"))


def _variants(prints: DataFrame) -> DataFrame:
    """One row per half and left-out bit: the key to join on, and what the left-out bit was.

    Bit ``HALF`` stands for "none left out"; there the side is null.
    """
    half = F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.shiftrightunsigned("fp", n * HALF).bitwiseAND(F.lit(2**HALF - 1)).alias("value"))
        for n in range(64 // HALF)]))
    bit = F.explode(F.sequence(F.lit(0), F.lit(HALF)))
    left_out = F.expr(f"shiftleft(1L, bit) & {2**HALF - 1}")
    return (prints.select("fp", half.alias("half")).select("fp", "half", bit.alias("bit"))
            .select("fp", (F.col("half.value").bitwiseAND(F.bitwise_not(left_out))
                           + (F.col("half.n") * 64 + F.col("bit")) * F.lit(2**HALF)).alias("key"),
                    F.when(F.col("bit") < HALF, F.col("half.value").bitwiseAND(left_out) != 0).alias("side")))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints ``fp`` that differ in one or two bits.

    Pairs that differ in a left-out bit meet there once, from its 0 side to its 1 side; pairs that
    agree in a half meet at the variant with nothing left out.  The join is a shuffle in any case:
    the variants are many times larger than the fingerprints, from which Spark estimates their size.
    """
    variants = _variants(prints)
    a = variants.filter(~F.coalesce("side", F.lit(False))).select(F.col("fp").alias("a"), "key", F.col("side").alias("side_a"))
    b = variants.filter(F.coalesce("side", F.lit(True))).select(F.col("fp").alias("b"), "key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    return (a.join(b.hint("merge"), "key").filter(near & (F.col("side_a").isNotNull() | (F.col("a") < F.col("b"))))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by two bits or fewer.

    Returns one row per input row: the id, ``text_hash``, the fingerprint ``fp``, ``group`` (the
    smallest fingerprint of the group) and ``component_id`` (its smallest id, null if it has none).
    Texts with equal fingerprints are always in one group, so copies cost no comparison; texts
    without words share fingerprint 0.  An empty table gives an empty result.

    All joins are shuffles: each side holds a row per fingerprint or group, so broadcasts of them
    would fill the driver's memory as the table grows.
    """
    spark = docs.sparkSession
    prints = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                fingerprint(F.col(text_col), shingle).alias("fp")), spark, "simhash")
    classes = stored(prints.groupBy("fp").agg(F.min("id").alias("id")), spark, "simhash-classes")
    groups = (connected_components(classes.select("fp"), fingerprint_links(classes), "fp")
              .withColumnRenamed("component", "group").join(classes.hint("merge"), "fp"))
    smallest = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = groups.select("fp", "group").join(smallest.hint("merge"), "group")
    return prints.withColumnRenamed("id", id_col).join(named.hint("merge"), "fp").select(id_col, "text_hash", "fp", "group", "component_id")


def keep_one_per_group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id come after all others, so one of them stays only where a whole group has no
    id.  Columns and their order are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, text_col, id_col, shingle)
    first = F.min(F.struct(F.col(id_col).isNull().alias("_none"), F.col(id_col).alias("_of"), F.col("text_hash").alias("_text")))
    keys = unused(docs, "_id", "_text")
    kept = groups.groupBy("group").agg(first.alias("_first")).select(F.xxhash64("_first._of").alias(keys[0]), F.col("_first._text").alias(keys[1]))
    rows = docs.withColumns(dict(zip(keys, (F.xxhash64(id_col), F.xxhash64(text_col)))))
    return rows.join(kept.hint("merge"), keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
