"""Packing tokenized documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how sequences are filled.  Lengths are placed longest
first, each into the emptiest packs that exist, and all packs with the same content are handled
as one pattern with a count.  The pieces of each length are then numbered, and a piece's number says
which pattern, sequence and offset it gets.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.token_pieces import piece_encoder
from tessera.llm.word_batches import slices
from tessera.sources.tables import stored


def pack_lengths(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Fill packs of ``capacity`` with ``histogram[length]`` pieces of each length.

    Returns runs as rows (length, first piece, pieces, first sequence, offset): piece ``first + i`` of a
    length lies in sequence ``first sequence + i`` at the offset.  The work depends on the number of
    distinct lengths, not of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    patterns: list[tuple[int, int, int]] = []  # (-room left, first sequence, how many sequences)
    opened = 0
    for length in sorted(histogram, reverse=True):
        placed, total = 0, histogram[length]
        while placed < total:
            if patterns and -patterns[0][0] >= length:
                room, first, count = heapq.heappop(patterns)
                room, taken = -room, min(count, total - placed)
                if taken < count:
                    heapq.heappush(patterns, (-room, first + taken, count - taken))
                runs.append((length, placed, taken, first, capacity - room))
                heapq.heappush(patterns, (length - room, first, taken))
                placed += taken
                continue
            copies = capacity // length
            full, rest = divmod(total - placed, copies)
            for count, each in ((full, copies), (min(1, rest), rest)):
                for copy in range(each if count else 0):
                    runs.append((length, placed, count, opened, copy * length))
                    placed += count
                if count and each * length < capacity:
                    heapq.heappush(patterns, (each * length - capacity, opened, count))
                opened += count
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    The pieces are written to the shared work folder and read back, so no text is encoded twice.
    Columns: piece_id (unique), doc_id, start, length, doc_tokens, ids (little-endian 32-bit
    integers) and ids_crc32.  A null or empty text is one piece that holds the end id alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = piece_encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        for ids_of_docs, texts in (part for batch in batches for part in slices(batch.column(0), batch.column(1))):
            done = 0
            for ids, lengths in encoder.encode(texts, end_id, at_once=1 << 18):
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, lengths[doc] - start)
                data, ends = ids.astype("<u4").tobytes(), 4 * np.r_[0, np.cumsum(length)]
                binary = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(data)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + np.arange(len(doc))), ids_of_docs.take(pa.array(done + doc)), pa.array(start), pa.array(length),
                     pa.array(lengths[doc]), binary], names=["piece_id", "doc_id", "start", "length", "doc_tokens", "ids"])
                done, number = done + len(lengths), number + len(doc)

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(id_col, text_col).mapInArrow(encode, f"piece_id long, doc_id {kind}, start long, length long, doc_tokens long, ids binary")
    return stored(pieces.withColumn("ids_crc32", F.crc32("ids")), docs.sparkSession, "pieces")


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (piece_id, length, ...) with the ``sequence_id`` and ``offset`` that packing gives each.

    Pieces of one length are numbered in buckets, so a length that most pieces share is split over
    tasks.  The driver sees the histogram and the runs made from it: at most ``capacity`` lengths.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.withColumn("_bucket", F.pmod(F.xxhash64("piece_id"), F.lit(buckets)))
    sizes = rows.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = pack_lengths(histogram, capacity)
    keys = runs[:, 0] << 48 | runs[:, 1]
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        own = length.to_numpy().astype(np.int64) << 48 | number.to_numpy()
        run = runs[np.searchsorted(keys, own, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + number.to_numpy() - run[:, 1]), pa.array(run[:, 4])], names=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("piece_id")) - 1
    numbered = rows.withColumn("_within", within).join(offsets, ["length", "_bucket"])
    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_within")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_sequences(assigned: DataFrame, pieces: DataFrame) -> DataFrame:
    """One row per sequence: its pieces in order (document, start, length) and all their ids.

    A sequence holds at most ``capacity`` tokens, so the groups are bounded.
    """
    joined = assigned.select("piece_id", "sequence_id", "offset").join(pieces, "piece_id")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    return (joined.groupBy("sequence_id").agg(parts.alias("_parts"))
            .select("sequence_id", F.expr("aggregate(_parts, 0L, (n, p) -> n + p.length)").alias("n_tokens"),
                    F.expr("transform(_parts, p -> struct(p.doc_id, p.start, p.length))").alias("pieces"),
                    F.expr("aggregate(_parts, cast('' as binary), (b, p) -> b || p.ids)").alias("ids")))
