"""Encoders against the tokenizer libraries, and files against what was written."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from wardflow.llm import byte_bpe, token_files, token_scan
from wardflow.llm.pieces import SPLIT_PATTERN

LETTERS = "aaabbcdeehtinés  \n\t'.,!中文字😀0123ßñ\x00"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(1)
    made = ["".join(rnd.choice(LETTERS) for _ in range(rnd.randrange(60))) for _ in range(3000)]
    return [*made, "", " ", "  ", "<|endoftext|> it's 12 o'clock", "a" * 5000, "The end. " * 3000]


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_and_library_encoder(texts, library):
    want = [library.encode_ordinary(t) for t in texts]
    own = byte_bpe.codec(byte_bpe.ranks_path())
    assert [x.tolist() for x in own.encode(texts)] == want
    other = token_files.library_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [x.tolist() for x in other.encode(texts)] == want
    assert [own.decode(np.array(x), step=3) for x in want] == texts


def test_encode_documents_keeps_rows_and_handles_null(spark):
    docs = spark.createDataFrame([(1, None, 9), (1, "Ünïcode 中", 8), (None, "", 7)], "doc_id long, text string, token_ids int")
    got = byte_bpe.encode_documents(docs, byte_bpe.ranks_path()).collect()
    assert sorted(r["decoded_text"] for r in got) == ["", "", "Ünïcode 中"]
    assert [len(r["token_ids"]) > 0 for r in got] == [False, True, False]


def test_token_file_reads_single_documents():
    rnd = random.Random(2)
    docs = [(i if i % 7 else None, np.array([rnd.randrange(1 << 32) for _ in range(rnd.choice([0, 1, 5, 900]))], "<u4").tobytes())
            for i in range(60)]
    out = pa.BufferOutputStream()
    writer = token_files.TokenFileWriter(out, frame_bytes=2000)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    data = out.getvalue()
    file = token_files.TokenFile(pa.BufferReader(data))
    assert [(i, ids) for rows in file.documents() for i, _, ids in rows] == docs
    assert [file.document(i) for i in range(len(docs))] == [ids for _, ids in docs]
    broken = bytearray(data.to_pybytes())
    broken[40] ^= 1
    with pytest.raises(Exception):
        list(token_files.TokenFile(pa.BufferReader(bytes(broken))).documents())


def test_token_files_keep_order_and_starts(spark, tmp_path):
    rows = [(i, "x" * (i % 5)) for i in range(50)] + [(None, "xx"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    manifest = token_files.write_token_files(docs, str(tmp_path / "f"), lambda ts: [np.frombuffer((t or "").encode(), "u1") for t in ts])
    got = sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(got) == len(rows)
    sizes = [len(r["ids"]) // 4 for r in got]
    assert [r["start"] for r in got] == [sum(sizes[:i]) for i in range(len(got))]
    assert sum(sizes) == sum(len(t or "") + 1 for _, t in rows)


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_scan_stitches_documents_over_blocks(spark, tmp_path, block):
    rnd = random.Random(4)
    want = []
    for name in ("a", "b", "c"):
        ids = [rnd.choice([0, 1, 2, 3, 4, 5]) for _ in range(60)] + ([0] if name == "a" else [5])
        np.array(ids, "<u2").tofile(tmp_path / f"{name}.bin")
        start = 0
        for i, x in enumerate(ids):
            if x == 0 or i == len(ids) - 1:
                want.append((name, start, i + 1 - start, x == 0))
                start = i + 1
    (tmp_path / "empty.bin").write_bytes(b"")
    got = token_scan.count_tokens(token_scan.flat_files(spark, str(tmp_path)), 0, block_tokens=block).collect()
    assert sorted((os.path.basename(r["path"])[0], r["start"], r["n_tokens"], r["closed"]) for r in got) == sorted(want)
    assert sorted(r["document"] for r in got if r["path"].endswith("a.bin")) == list(range(sum(w[0] == "a" for w in want)))
