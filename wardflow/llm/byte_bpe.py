"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

**Encoding.**  A sequence of tokens is the BPE encoding of its bytes exactly when
every two neighbours would stay apart if only their own bytes were encoded.  So
the merge table compiles into a transducer: it reads bytes down the trie of the
vocabulary and may close a token where its bytes spell one that may follow the
token before.  It is determinised lazily: a state is the set of ways in which the
bytes read so far can still continue, each with the tokens not yet certain; what
all of them share is emitted at once.  The lookahead is therefore never longer than
the longest token.  States and their transitions are remembered as they occur.

**Decoding.**  The bytes of tokens pass through a state machine for UTF-8, which
keeps an unfinished character until its last byte arrives.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from wardflow.llm.batches import bound_batches
from wardflow.llm.pieces import REMEMBERED_BYTES, SPLIT_PATTERN, TextEncoder

#: Texts that a task encodes and decodes together.
ROWS_AT_ONCE = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class MergeTransducer:
    """Encodes the bytes of one piece; see the module's description."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 400_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.max_transitions = max_transitions
        self._children: list[dict[int, int]] = [{}]
        self._token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                nxt = self._children[node].get(byte)
                if nxt is None:
                    nxt = self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._token_at.append(None)
                node = nxt
            self._token_at[node] = rank
        self._apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        # A way to go on: (trie node of the open token, last closed token, tokens not yet emitted).
        start = ((0, -1, ()),)
        self._states = {start: 0}
        self._ways = [start]
        self._step: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]
        self._n_transitions = 0

    def merged(self, data: bytes) -> list[int]:
        """The merges applied one by one, lowest rank first: what the transducer is compiled from."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if best == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _may_follow(self, before: int, token: int) -> bool:
        key = (before, token)
        known = self._apart.get(key)
        if known is None:
            if len(self._apart) >= self.max_transitions:
                self._apart.clear()
            head = self.tokens[before] if before >= 0 else b""
            want = [before, token] if before >= 0 else [token]
            known = self._apart[key] = self.merged(head + self.tokens[token]) == want
        return known

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        ways = []
        for node, before, waiting in self._ways[state]:
            nxt = self._children[node].get(byte)
            if nxt is None:
                continue
            if self._children[nxt]:
                ways.append((nxt, before, waiting))
            token = self._token_at[nxt]
            if token is not None and self._may_follow(before, token):
                ways.append((0, token, (*waiting, token)))
        waits = [w for _, _, w in ways]
        sure = 0
        for column in zip(*waits):
            if any(t != column[0] for t in column):
                break
            sure += 1
        emitted = waits[0][:sure]
        key = tuple(sorted((node, before, w[sure:]) for node, before, w in ways))
        target = self._states.get(key)
        if target is None:
            target = self._states[key] = len(self._ways)
            self._ways.append(key)
            self._step.append({})
        self._step[state][byte] = (target, emitted)
        self._n_transitions += 1
        return target, emitted

    def encode(self, data: bytes) -> list[int]:
        if len(data) < 2:
            return [self.ranks[data]] if data else []
        if self._n_transitions >= self.max_transitions:
            self._forget()
        out: list[int] = []
        state, step = 0, self._step
        for byte in data:
            move = step[state].get(byte) or self._move(state, byte)
            state = move[0]
            if move[1]:
                out += move[1]
        for node, _, waiting in self._ways[state]:
            if node == 0:
                return out + list(waiting)
        raise ValueError("the vocabulary lacks a byte of the text")


class StreamDecoder:
    """Turns tokens into text as they arrive; holds back the bytes of an unfinished character."""

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens = tokens
        self._machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self._machine.decode(b"".join(map(self._tokens.__getitem__, ids)))

    def close(self) -> str:
        return self._machine.decode(b"", True)


class Codec:
    """Encodes whole texts with a transducer and decodes them in steps of ``step`` tokens.

    ``limit`` bounds the bytes of chunks and of pieces, each, whose ids are remembered, and in proportion the transducer's transitions.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, limit: int = REMEMBERED_BYTES):
        self.transducer = MergeTransducer(ranks, max(1000, 400_000 * limit // REMEMBERED_BYTES))
        self._encode = TextEncoder(self._encode_pieces, pattern, limit)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [np.array(self.transducer.encode(p.encode()), "<u4").tobytes() for p in pieces]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        return self._encode(texts)

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> str:
        stream = StreamDecoder(self.transducer.tokens)
        parts = [stream.feed(ids[i:i + step].tolist()) for i in range(0, len(ids), step)]
        return "".join([*parts, stream.close()])


@lru_cache(maxsize=2)
def codec(path: str, limit: int = REMEMBERED_BYTES) -> Codec:
    """One codec for each vocabulary and Python worker."""
    return Codec(read_ranks(path), limit=limit)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, path: str, text: str = "text", limit: int = REMEMBERED_BYTES) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``, the text that these ids give back.

    Rows are independent: nothing is shuffled, and a task works on ``ROWS_AT_ONCE`` texts
    at a time.  NULL and empty texts have no ids and decode to an empty text.
    Columns of these names in ``docs`` are replaced.  Workers keep what they remember for later tasks, also of other jobs: a
    smaller ``limit`` leaves these more memory and takes more time.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("token_ids", "decoded_text")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path, limit)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = list(own.encode(part.column(text).to_pylist()))
                ends = np.cumsum([0, *map(len, ids)]).astype("i4")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype("i4")))
                decoded = pa.array([own.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, decoded], [*part.schema.names, "token_ids", "decoded_text"])

    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())])
    return docs.mapInArrow(code, schema)
