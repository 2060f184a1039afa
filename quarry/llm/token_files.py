"""Token ids of a corpus in binary files of shuffled bit or byte planes.

A file holds the ids of consecutive documents, without gaps. The ids are cut into
chunks of a fixed number of ids. Each chunk is transposed, so that byte (or bit) 0 of
all its ids comes first, then byte 1 and so on, and each such plane is compressed by
itself with zstandard: the high planes of a small vocabulary are nearly constant and
vanish. Any range of ids can be read without reading the rest.

Layout, all numbers little-endian::

    magic   8 bytes  b"IDPLANE1"
    chunks           the compressed planes, one after another
    index            zstandard: per chunk and plane the compressed length, uint32
    documents        zstandard: doc_id int64 each, whether it is null uint8 each, token count int64 each
    footer  48 bytes planes per id, ids per chunk, ids, documents, length of index, length of documents: uint64
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import slices, stored, table, tokenizer_file
from quarry.llm.tokens import shared_encoder
from quarry.session import fresh_path, ship_package

MAGIC = b"IDPLANE1"
FOOTER = 48
END_ID = 2


def shuffle_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids."""
    by_byte = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == 4:
        return [by_byte[:, k].tobytes() for k in range(4)]
    bits = np.unpackbits(by_byte, axis=1, bitorder="little")
    return [np.packbits(bits[:, k]).tobytes() for k in range(32)]


def join_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids whose planes these are."""
    rows = [np.frombuffer(p, dtype=np.uint8) for p in planes]
    if len(planes) == 32:
        bits = np.stack([np.unpackbits(r, count=count) for r in rows], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    return np.stack(rows, axis=1).reshape(-1).view("<u4")


class PlaneWriter:
    """Writes one file; documents are appended in order."""

    def __init__(self, uri: str, planes: int = 4, chunk: int = 1 << 18) -> None:
        self.uri, self.planes, self.chunk = uri, planes, chunk
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = system.open_output_stream(path)
        self.out.write(MAGIC)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = 0
        self.lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        self.counts: list[int] = []

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        if self.held >= self.chunk:
            self._flush(self.held // self.chunk * self.chunk)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, dtype="<u4")
        for at in range(0, count, self.chunk):
            for plane in shuffle_planes(ids[at : min(at + self.chunk, count)], self.planes):
                packed = self.pack.compress(plane)
                self.lengths.append(len(packed))
                self.out.write(packed)
        self.waiting, self.held = [ids[count:].copy()], len(ids) - count

    def close(self) -> None:
        self._flush(self.held)
        index = self.pack.compress(np.array(self.lengths, dtype="<u4").tobytes())
        documents = self.pack.compress(
            np.array([d or 0 for d in self.doc_ids], dtype="<i8").tobytes()
            + np.array([d is None for d in self.doc_ids], dtype="u1").tobytes()
            + np.array(self.counts, dtype="<i8").tobytes()
        )
        footer = [self.planes, self.chunk, self.ids, len(self.counts), len(index), len(documents)]
        self.out.write(index + documents + np.array(footer, dtype="<u8").tobytes())
        self.out.close()


class PlaneReader:
    """Reads any range of ids of one file by its chunk index."""

    def __init__(self, uri: str) -> None:
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        if self.file.read_at(8, 0) != MAGIC:
            raise ValueError(f"{uri} is no file of id planes")
        footer = np.frombuffer(self.file.read_at(FOOTER, size - FOOTER), dtype="<u8").astype(int).tolist()
        self.planes, self.chunk, self.ids, docs, index, documents = footer
        unpack = zstandard.ZstdDecompressor().decompress
        at = size - FOOTER - documents - index
        lengths = np.frombuffer(unpack(self.file.read_at(index, at)), dtype="<u4").astype(np.int64)
        self.ends = len(MAGIC) + np.concatenate(([0], np.cumsum(lengths)))
        raw = unpack(self.file.read_at(documents, at + index))
        self.doc_ids = np.frombuffer(raw, dtype="<i8", count=docs)
        self.null_ids = np.frombuffer(raw, dtype="u1", count=docs, offset=8 * docs).astype(bool)
        self.counts = np.frombuffer(raw, dtype="<i8", count=docs, offset=9 * docs)
        self.latest: tuple[int, np.ndarray] = (-1, np.empty(0, dtype="<u4"))

    def _chunk(self, k: int) -> np.ndarray:
        if self.latest[0] != k:
            at = self.ends[k * self.planes : (k + 1) * self.planes + 1]
            raw = self.file.read_at(int(at[-1] - at[0]), int(at[0]))
            cuts = (at - at[0]).tolist()
            unpack = zstandard.ZstdDecompressor().decompress
            planes = [unpack(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
            self.latest = (k, join_planes(planes, min(self.chunk, self.ids - k * self.chunk)))
        return self.latest[1]

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        parts = [
            self._chunk(k)[max(0, start - k * self.chunk) : stop - k * self.chunk]
            for k in range(start // self.chunk, -(-stop // self.chunk))
        ]
        return np.concatenate(parts) if parts else np.empty(0, dtype="<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, planes: int = 4,
                      ids_per_file: int = 1 << 26) -> DataFrame:
    """Encode every text and write the ids, in ascending ``doc_id`` order, as files of planes below ``folder``.

    Returns the list of files: ``part, number`` (their order), ``uri, n_docs, n_tokens``.
    A NULL text is an empty one; every document ends with ``end_id``. NULL ids come
    first, equal ids follow in order of text. A task that is run again writes files of
    new names, and only those of the run that counted are listed. An empty table gives
    an empty list. Other columns are ignored. ``folder`` may be any place that Arrow's file
    systems reach from all executors.
    """
    if planes not in (4, 32):
        raise ValueError("planes: 4 for byte planes, 32 for bit planes")
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(definition.value), TaskContext.get().partitionId()
        files: list[PlaneWriter] = []
        for batch in slices(batches, 512):
            ids, starts = encoder.encode(batch.column(1))
            for doc_id, a, b in zip(batch.column(0).to_pylist(), starts.tolist(), starts[1:].tolist()):
                if not files or files[-1].ids >= ids_per_file:
                    if files:
                        files[-1].close()
                    files.append(PlaneWriter(f"{folder}/{part:06d}-{len(files):04d}-{uuid.uuid4().hex}.ids", planes))
                files[-1].append(doc_id, np.append(ids[a:b], np.uint32(end_id)))
        if files:
            files[-1].close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(files), pa.int32()),
                "number": pa.array(range(len(files)), pa.int32()),
                "uri": [f.uri for f in files],
                "n_docs": pa.array([len(f.counts) for f in files], pa.int64()),
                "n_tokens": pa.array([f.ids for f in files], pa.int64()),
            })

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(write, "part int, number int, uri string, n_docs long, n_tokens long"), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id, start`` (ids before it), ``n_tokens, ids`` (4 bytes each)."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["uri"], batch["start"]):
                reader = PlaneReader(uri)
                ends = np.concatenate(([0], np.cumsum(reader.counts)))
                for at in range(0, len(reader.counts), 256):
                    some = slice(at, at + 256)
                    yield pd.DataFrame({
                        "doc_id": pd.array(reader.doc_ids[some], dtype="Int64").copy(),
                        "start": start + ends[:-1][some],
                        "n_tokens": reader.counts[some],
                        "ids": [reader.read(a, b).tobytes() for a, b in zip(ends[:-1][some].tolist(), ends[1:][some].tolist())],
                    }).assign(doc_id=lambda x, gone=reader.null_ids[some]: x["doc_id"].mask(gone))

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("uri", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "uri")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    files = write_token_files(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                              fresh_path(spark, "llm", "ids"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
