"""Token ids of documents in seekable Zstandard files.

A file is a run of independent frames of token ids, then a skippable frame with the table of its
documents, then the seek table of the Zstandard seekable format: compressed size, plain size and
checksum (the low half of XXH64) of every frame.  Any Zstandard decoder reads the ids in sequence; a
reader with the seek table decompresses only the frames that hold the documents it wants.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.token_pieces import piece_encoder
from tessera.session import work_path
from tessera.sources.tables import stored

SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_TOKENS = 1 << 16


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after another; ``close`` adds the table of documents and the seek table."""

    def __init__(self, sink, wide: bool = True):
        self.sink, self.dtype = sink, "<u4" if wide else "<u2"
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.tables: list[pa.RecordBatch] = []
        self.waiting, self.held = [], 0

    def write(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.tables.append(pa.RecordBatch.from_arrays([doc_ids, pa.array(lengths, pa.int64())], names=["doc_id", "n_tokens"]))
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        if self.held >= FRAME_TOKENS:
            self._flush(FRAME_TOKENS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.dtype)
        while len(ids) >= max(1, least):
            plain = ids[:FRAME_TOKENS].tobytes()
            packed = self.compressor.compress(plain)
            self.sink.write(packed)
            self.frames.append((len(packed), len(plain), _checksum(plain)))
            ids = ids[FRAME_TOKENS:]
        self.waiting, self.held = [ids], len(ids)

    def close(self) -> None:
        self._flush(1)
        table = pa.BufferOutputStream()
        schema = (self.tables[0].schema if self.tables else pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])).with_metadata({"ids": self.dtype})
        with pa.ipc.new_stream(table, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in self.tables:
                out.write_batch(batch)
        content = table.getvalue().to_pybytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(content)) + content)
        self.frames.append((len(content) + 8, 0, _checksum(content)))
        seek = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(seek)) + seek)


class TokenFile:
    """Reads documents of one file by their place in it, decompressing only the frames they lie in."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        n, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("not a seekable token file")
        source.seek(size - 9 - 12 * n)
        self.frames = list(struct.iter_unpack("<III", source.read(12 * n)))
        self.begins = np.r_[0, np.cumsum([f[0] for f in self.frames])]
        source.seek(int(self.begins[n - 1]) + 8)
        content = source.read(self.frames[-1][0] - 8)
        self._check(content, n - 1)
        table = pa.ipc.open_stream(content).read_all()
        self.dtype = table.schema.metadata[b"ids"].decode()
        self.doc_ids = table["doc_id"].combine_chunks()
        self.ends = np.cumsum(table["n_tokens"].to_numpy())
        self.tokens = np.cumsum([f[1] // np.dtype(self.dtype).itemsize for f in self.frames[:-1]])
        self.opened: tuple[int, np.ndarray] = (-1, np.zeros(0, self.dtype))

    def __len__(self) -> int:
        return len(self.ends)

    def _check(self, data: bytes, frame: int) -> None:
        if _checksum(data) != self.frames[frame][2]:
            raise ValueError(f"frame {frame} is damaged")

    def _frame(self, k: int) -> np.ndarray:
        if self.opened[0] != k:
            self.source.seek(int(self.begins[k]))
            plain = zstandard.ZstdDecompressor().decompress(self.source.read(self.frames[k][0]), max_output_size=self.frames[k][1])
            self._check(plain, k)
            self.opened = (k, np.frombuffer(plain, dtype=self.dtype))
        return self.opened[1]

    def ids(self, place: int) -> np.ndarray:
        """All token ids of the document at this place, as 32-bit integers."""
        start, end = int(self.ends[place - 1]) if place else 0, int(self.ends[place])
        parts, k = [np.zeros(0, "<u4")], bisect_right(self.tokens, start)
        while start < end:
            before = int(self.tokens[k - 1]) if k else 0
            parts.append(self._frame(k)[start - before:end - before].astype("<u4"))
            start, k = int(self.tokens[k]), k + 1
        return np.concatenate(parts)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending order of document id.

    Files go to a new folder under the session's shared work folder, one for each range of ids.
    Every attempt of a task writes a file of its own and only the returned list says which files
    count, so lost executors and repeated attempts do no harm.  Null texts are empty; rows without an
    id come first; repeated ids keep all their rows, ordered by a hash of the text.

    Returns one row per file: file_no, path, n_docs, n_tokens and ``start``, the tokens before it.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        number, encoder = TaskContext.get().partitionId(), piece_encoder(tokenizer_path)
        name, n_docs, n_tokens = f"part-{number:06d}-{uuid.uuid4().hex}.zst", 0, 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as sink:
            file = TokenFileWriter(sink, encoder.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16)
            for batch in batches:
                done = 0
                for ids, lengths in encoder.encode(batch.column(1), end_id):
                    file.write(batch.column(0).slice(done, len(lengths)), lengths, ids)
                    done, n_docs, n_tokens = done + len(lengths), n_docs + len(lengths), n_tokens + len(ids)
            file.close()
        yield pa.RecordBatch.from_pydict({"file_no": [number], "path": [f"{folder}/{name}"], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = docs.select(F.col(id_col), F.col(text_col), F.xxhash64(text_col).alias("_hash"))
    order = [id_col, "_hash"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(id_col, text_col)
             .mapInArrow(write, "file_no long, path string, n_docs long, n_tokens long"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return stored(files, spark, "token-files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_type: str = "bigint", places: Sequence[int] | None = None) -> DataFrame:
    """Documents of the listed files: doc_id, ``start`` (tokens of all documents before it), n_tokens and
    ``ids`` (little-endian 32-bit integers).  ``places`` picks documents by their place in each file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    file = TokenFile(source)
                    wanted = [p for p in places if p < len(file)] if places is not None else range(len(file))
                    for first in range(0, len(wanted), 500):
                        some = np.array(wanted[first:first + 500], dtype=np.int64)
                        ids = [file.ids(int(p)) for p in some]
                        n = np.array([len(x) for x in ids], dtype=np.int64)
                        yield pa.RecordBatch.from_arrays([file.doc_ids.take(pa.array(some)), pa.array(start + file.ends[some] - n), pa.array(n),
                                                          pa.array([x.tobytes() for x in ids], pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(tasks).mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")
