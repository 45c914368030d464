"""Token files in independent zstandard frames with a seek table.

A file holds the token ids of whole documents, in order, as little-endian unsigned
32-bit integers:

- data frames, each a complete zstandard frame of one or more whole documents;
- a skippable frame with the document index: for each document its id, whether the
  id is NULL, and its number of ids;
- a skippable frame with the seek table: for each frame before it the compressed
  size, the size of its content and a checksum of that content, then the number of
  frames, a descriptor and the format's mark.

Any zstandard tool can decompress such a file.  A reader that wants a few documents
reads the tables at the end, then only the frames that hold them.

Files are written by the tasks of a Spark job under new names.  The manifest, itself
a table that Spark commits, says which of them count, so a repeated or lost task
leaves nothing that readers see.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.pieces import TextEncoder

INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

MANIFEST_SCHEMA = "file_no int, path string, n_documents long, n_ids long"
DOCUMENT_SCHEMA = "doc_id long, position long, ids binary"


#: A chunk without white space but a space before it and single line breaks between visible characters.
_SINGLE_BREAKS = re.compile(r" ?\S++(?:\n\S++)*+")


class LibraryEncoder:
    """Encodes texts with a vocabulary of the tokenizers library, which gets each chunk once.

    Unknown chunks go to the library together, a line each: a line break between visible characters is a token
    of its own there, so the ids can be cut at it again.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._break = self._ids("\n")[0]
        self.encode = TextEncoder(self._encode_chunks, pattern=None)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        out: list = [None] * len(chunks)
        plain = [i for i, c in enumerate(chunks) if _SINGLE_BREAKS.fullmatch(c)]
        if plain:
            ids = self._ids("\n".join([chunks[i] for i in plain]))
            # The break that ends each chunk comes after those within it.
            last = np.cumsum([chunks[i].count("\n") + 1 for i in plain[:-1]], dtype="i8") - 1
            ends = np.flatnonzero(ids == self._break)[last]
            raw = ids.tobytes()
            for i, a, b in zip(plain, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=True):
                out[i] = raw[4 * a:4 * b]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, found in zip(rest, self._tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder for each vocabulary and Python worker."""
    return LibraryEncoder(path)


def open_fs(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return pafs.FileSystem.from_uri(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


class TokenFileWriter:
    """Writes documents to an open binary stream, holding no more than one frame in memory."""

    def __init__(self, out, frame_bytes: int = 1 << 18, level: int = 3):
        self._out, self._frame_bytes = out, frame_bytes
        self._zstd = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open: list[bytes] = []
        self._open_bytes = 0
        self._frames: list[tuple[int, int, int]] = []
        self._doc_ids: list[int | None] = []
        self._sizes: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._doc_ids.append(doc_id)
        self._sizes.append(len(ids) // 4)
        self._open.append(ids)
        self._open_bytes += len(ids)
        if self._open_bytes >= self._frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        if self._open_bytes:
            content = b"".join(self._open)
            frame = self._zstd.compress(content)
            self._out.write(frame)
            self._frames.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self._open, self._open_bytes = [], 0

    def close(self) -> None:
        self._end_frame()
        null = np.array([d is None for d in self._doc_ids], "u1")
        doc_ids = np.array([d or 0 for d in self._doc_ids], "<i8")
        index = doc_ids.tobytes() + np.array(self._sizes, "<u8").tobytes() + null.tobytes()
        frame = _skippable(INDEX_MAGIC, self._zstd.compress(index))
        self._out.write(frame)
        self._frames.append((len(frame), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        end = np.array([len(self._frames)], "<u4").tobytes() + bytes([HAS_CHECKSUMS]) + np.array(
            [SEEKABLE_MAGIC], "<u4").tobytes()
        self._out.write(_skippable(SEEK_TABLE_MAGIC, np.array(self._frames, "<u4").tobytes() + end))


class TokenFile:
    """Reads documents from an open seekable file; decompresses only the frames it needs."""

    def __init__(self, file):
        self._file, self._zstd = file, zstandard.ZstdDecompressor()
        size = file.size()
        end = self._at(size - 9, 9)
        if int.from_bytes(end[5:], "little") != SEEKABLE_MAGIC:
            raise ValueError("not a token file: its seek table is missing")
        n = int.from_bytes(end[:4], "little")
        table = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype("i8")
        self._starts = np.concatenate([[0], np.cumsum(table[:, 0])])
        index = self._zstd.decompress(self._at(self._starts[-2] + 8, table[-1, 0] - 8))
        n_docs = len(index) // 17
        null = np.frombuffer(index, "u1", n_docs, 16 * n_docs)
        ids = np.frombuffer(index, "<i8", n_docs)
        self.doc_ids = [None if x else int(d) for d, x in zip(ids, null, strict=True)]
        self.sizes = np.frombuffer(index, "<u8", n_docs, 8 * n_docs).astype("i8")
        self._frames = table[:-1]
        self._frame_ends = np.cumsum(self._frames[:, 1]) // 4
        self._doc_ends = np.cumsum(self.sizes)

    def _at(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))

    def frame(self, k: int) -> bytes:
        content = self._zstd.decompress(self._at(self._starts[k], self._frames[k, 0]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self._frames[k, 2]:
            raise ValueError(f"frame {k} doesn't match its checksum")
        return content

    def document(self, i: int) -> bytes:
        """The ids of the ``i``-th document."""
        if not self.sizes[i]:
            return b""
        k = int(np.searchsorted(self._frame_ends, self._doc_ends[i] - 1, "right"))
        start = self._doc_ends[i] - self.sizes[i] - (self._frame_ends[k] - self._frames[k, 1] // 4)
        return self.frame(k)[4 * start:4 * (start + self.sizes[i])]

    def documents(self) -> Iterator[list[tuple[int | None, int, bytes]]]:
        """All documents in order, a frame's at a time: id, ids before it in this file, its ids."""
        k, content, base, batch = -1, b"", 0, []
        for doc_id, end, size in zip(self.doc_ids, self._doc_ends, self.sizes, strict=True):
            if size and (k < 0 or end > self._frame_ends[k]):
                if batch:
                    yield batch
                k, batch = k + 1, []
                content, base = self.frame(k), end - size
            batch.append((doc_id, int(end - size), content[4 * (end - size - base):4 * (end - base)] if size else b""))
        if batch:
            yield batch


def write_token_files(docs: DataFrame, folder: str, encode: Callable[[Iterable[str]], Iterable[np.ndarray]], end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``; return their manifest.

    Documents are in ascending order of ``doc_id`` through the files in order of
    ``file_no``, NULL first; equal ids keep no set order.  ``encode`` turns texts into
    their ids; ``end_id`` closes every document, so a NULL or empty text has one id.  One
    range shuffle of the texts; a task keeps one frame and its index in memory.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/{number:06d}-{uuid.uuid4().hex}.zst"
        fs, local = open_fs(path)
        end, n_docs, n_ids, writer, out = np.array([end_id], "<u4").tobytes(), 0, 0, None, None
        for batch in batches:
            if writer is None and len(batch):
                fs.create_dir(os.path.dirname(local), recursive=True)
                out = fs.open_output_stream(local, compression=None)
                writer = TokenFileWriter(out)
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"]), strict=True):
                ids = ids.astype("<u4").tobytes() + end
                writer.add(None if pd.isna(doc_id) else int(doc_id), ids)
                n_docs, n_ids = n_docs + 1, n_ids + len(ids) // 4
        if writer is not None:
            writer.close()
            out.close()
            yield pd.DataFrame({"file_no": [number], "path": [path], "n_documents": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = f"{folder.rstrip('/')}/manifest"
    ordered.mapInPandas(write, MANIFEST_SCHEMA).write.parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``: doc_id, start (ids of all documents before it), ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"], strict=True):
                fs, local = open_fs(path)
                with fs.open_input_file(local) as file:
                    for rows in TokenFile(file).documents():
                        out = pd.DataFrame(rows, columns=["doc_id", "position", "ids"])
                        out["doc_id"] = pd.array([r[0] for r in rows], "Int64")
                        yield out.assign(position=out["position"] + before)

    # The manifest has a row for each file, so one ordered pass over it is small.
    before = F.sum("n_ids").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return (files.repartition(max(1, manifest.count())).mapInPandas(read, DOCUMENT_SCHEMA)
            .withColumnRenamed("position", "start"))
