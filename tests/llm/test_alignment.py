"""Token alignment against a version that writes out every link."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wardflow.llm import alignment

TEXTS = [
    (1, "The same words, the same links."), (1, "The same words, the same links."), (2, None), (3, ""), (None, "no id\tand a tab  "), (4, " "), (5, "\n\n x"),
    (6, "a ▁ b"), (7, "<|endoftext|> <s> <0x41> 漢字です。 \x00 é́ 🙂🙂 Ünï"), (8, "=" * 3000 + " " + "-" * 701 + "\n" * 50), (9, "naïve " * 700),
    (10, "Unbelievably straightforward tokenization; internationalisation's hyperparameters!"),
    (11, "a  b  c \n d\n e"), (12, "x\x1c \x1cy \xa0z\xa0 \u3000"), (13, " before and behind "),
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(texts, paths):
    a, b, own = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1]), alignment.aligner(*paths)
    a.encode_special_tokens = True
    documents, counts = [], Counter()
    for doc_id, text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a, bytes_b = [own.bytes_a[i] for i in ids_a], [own.bytes_b[i] for i in ids_b]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            i = j = end_a = end_b = 0
            group = ([], [])
            while i < len(ids_a) or j < len(ids_b):
                if end_a <= end_b and i < len(ids_a):
                    group[0].append(ids_a[i])
                    end_a += len(bytes_a[i])
                    i += 1
                else:
                    group[1].append(ids_b[j])
                    end_b += len(bytes_b[j])
                    j += 1
                if end_a == end_b:
                    groups.append(group)
                    group = ([], [])
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        counts.update(links.keys())
        documents.append((doc_id, groups, links))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = Counter()
    for doc_id, groups, links in documents:
        said = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out[(doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
             sum(n for k, n in links.items() if counts[k] == most[k[0]]), sum(n * counts[k] for k, n in links.items()),
             hashlib.sha256(said.encode()).hexdigest() if groups else "")] += 1
    return out


@pytest.mark.parametrize("in_memory", [1 << 20, 3, 0])
def test_equals_brute_force(spark, paths, in_memory):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, row int").repartition(3)
    got = alignment.link_tokens(docs, *paths, in_memory=in_memory).collect()
    assert Counter(map(tuple, got)) == brute(TEXTS, paths)


def test_no_documents(spark, paths):
    assert alignment.link_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_forgotten_words_are_aligned_again(paths):
    texts = [t or "" for _, t in TEXTS]
    one, other = alignment.aligner(*paths), alignment.Aligner(*paths, limit=1)
    for some in (texts, texts[::-1], texts[:3], []):
        for x, y in zip(one.align(some), other.align(some), strict=True):
            assert (x is None) == (y is None) and (x is None or (x[:4] == y[:4] and all((p == q).all() for p, q in zip(x[4:], y[4:]))))
    assert len(other._known) < len(one._known)
