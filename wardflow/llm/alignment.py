"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Both tokenizers encode a text; wherever tokens of both end at the same byte, the text is cut.  What lies between
two cuts is a group: its tokens are linked, each of one side with each of the other.  A pair's count is the
number of documents that hold it linked.

**Fast path.**  Most groups are one token against one of the same bytes.  An array gives each id of the first
vocabulary its counterpart in the second, so these pairs need only one number and are counted in vectors as long as the
vocabulary.  Only pairs of other groups are counted by a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import bound_batches
from wardflow.sources.tables import stored

#: The most frequent pairs, so many at most, are looked up in memory; the rest are joined.
PAIRS_IN_MEMORY = 1 << 20
#: Texts that a task aligns together.
TEXTS_AT_ONCE = 2000
#: Words that go to the vocabularies as one text.
WORDS_AT_ONCE = 128
#: Bytes of aligned words that a worker remembers.
REMEMBERED_BYTES = 96 << 20
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?<! )(?= \S)")
_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _byte_of() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones stand for themselves, others for the next free ones from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _runs(sizes: np.ndarray) -> np.ndarray:
    """The numbers from 0 below each size, one run after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _summed(owners: np.ndarray, pairs: np.ndarray, links: np.ndarray, n_owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's distinct pairs, one owner after the other, with the sum of their links; and how many each has."""
    keys, at = np.unique(owners << 32 | pairs, return_inverse=True)
    return keys & 0xFFFFFFFF, np.bincount(at, links, len(keys)).astype("i8"), np.bincount(keys >> 32, minlength=n_owners)


def words_of(text: str) -> list[str]:
    """A text cut at spaces between words, where neither vocabulary merges across; more spaces in a row stay with their word."""
    if _SPACE_BEFORE_SPACE.search(" " + text):
        return [part[1:] for part in _CUT.split(" " + text) if part]
    return text.split(" ")


class Aligner:
    """Encodes texts with both vocabularies and groups their tokens by the bytes that they cover.

    Tokens of both end between words, so each distinct word is aligned once, and a text's groups are those of its words.
    """

    def __init__(self, path_a: str, path_b: str, limit: int = REMEMBERED_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._b = b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        byte_of = _byte_of()
        with open(path_a, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in byte_of for c in token):
                self.bytes_a[i] = bytes(byte_of[c] for c in token)
        self.bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b"" if b.is_control(i) or b.is_unknown(i) else
                        b.id_to_piece(i).replace("\u2581", " ").encode() for i in range(b.get_piece_size())]
        if len(self.bytes_a) * len(self.bytes_b) > 1 << 32:
            raise ValueError("the vocabularies are too large: a pair of ids has to fit into 32 bits")
        # Of two ids with the same bytes, the piece goes before the single byte.
        of_bytes = {x: i for i, x in sorted(enumerate(self.bytes_b), key=lambda e: not b.is_byte(e[0])) if x}
        self.same = np.array([of_bytes.get(x, -1) if x else -1 for x in self.bytes_a], "i8")
        self._sizes = [np.array(list(map(len, x)), "i8") for x in (self.bytes_a, self.bytes_b)]
        # Each id as text, with what stands behind it: within a group, or at the end of its side.
        self._texts = [f"{i}{end}" for x, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for end in ends for i in range(len(x))]
        self._limit = limit
        self._forget()

    def _forget(self) -> None:
        self._held, self._known = 0, {}  # the place of each known word in what follows
        self._groups: list[str] = []
        self._counts = np.zeros((0, 4), "i8")  # tokens of either side, groups, pairs
        self._pairs = self._links = np.zeros(0, "i8")

    def align(self, texts: list[str]) -> Iterator[tuple | None]:
        """For each text its numbers of tokens and groups, the groups as text, and its distinct pairs with their links.

        None for a text without tokens.  A pair is a number: the first id times the size of the second vocabulary, plus
        the second id.
        """
        words, ends = [], [0]
        for text in texts:
            if text:
                words += words_of(text)
            ends.append(len(words))
        if self._held > self._limit:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self._known.__getitem__, words), "i8", len(words))
        counts = self._counts[at]
        n_pairs = counts[:, 3]
        first = (np.cumsum(self._counts[:, 3]) - self._counts[:, 3])[at]
        where = np.repeat(first, n_pairs) + _runs(n_pairs)
        pairs, links, sizes = _summed(np.repeat(np.repeat(np.arange(len(texts)), np.diff(ends)), n_pairs),
                                      self._pairs[where], self._links[where], len(texts))
        # A word without groups is one that the second vocabulary doesn't give back.
        totals = np.zeros((len(words) + 1, 4), "i8")
        np.cumsum(np.column_stack([counts[:, :3], counts[:, 2] == 0]), axis=0, out=totals[1:])
        totals, last = np.diff(totals[ends], axis=0).tolist(), np.cumsum(sizes).tolist()
        for i, (n_a, n_b, n_groups, n_lost) in enumerate(totals):
            if n_lost or not n_groups:
                yield None
                continue
            groups = "".join(map(self._groups.__getitem__, at[ends[i]:ends[i + 1]].tolist()))[:-1]
            own = slice(last[i] - int(sizes[i]), last[i])
            yield n_a, n_b, n_groups, groups, pairs[own], links[own]

    def _learn(self, words: list[str]) -> None:
        """Align words that aren't known yet."""
        # White space at either end would merge with the space between two words.
        joined = [w for w in words if not (w[0].isspace() or w[-1].isspace())]
        left = [joined[i:i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)]
        left += [[w] for w in words if w[0].isspace() or w[-1].isspace()]
        found, lost, a, b = [], [], [], []
        while left:
            some = left.pop()
            text = " ".join(some)
            ids = self._b.encode(text)
            # A byte-level vocabulary gives back every text; one of pieces may not.
            if b"".join(map(self.bytes_b.__getitem__, ids)) == (" " + text).encode():
                found += some
                a.append(np.array(self._a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, "i8"))
                b.append(np.array(ids, "i8"))
            elif len(some) > 1:
                left += [[w] for w in some]
            else:
                lost += some
        counts = np.zeros((len(found) + len(lost), 4), "i8")
        if found:
            counts[:len(found)], groups, pairs, links = self._group(found, np.concatenate(a), np.concatenate(b))
            self._groups += groups
            self._pairs, self._links = np.concatenate([self._pairs, pairs]), np.concatenate([self._links, links])
            self._held += sum(map(len, groups)) + 16 * len(pairs)
        self._groups += [""] * len(lost)
        self._known.update(zip(found + lost, range(len(self._known), len(self._known) + len(counts)), strict=True))
        self._counts = np.concatenate([self._counts, counts])
        # A word is two objects, their places and its row of counts; a character takes up to four bytes.
        self._held += 250 * len(words) + 4 * sum(map(len, words))

    def _group(self, words: list[str], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Of words that follow each other: the counts and groups of each, and their pairs and links in the same order."""
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)  # the tokens that end a group
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        # A token stands behind all tokens of its side, and those of the other side in the groups before (b: and in its own).
        code, size_a, size_b = np.empty(len(a) + len(b), "i8"), len(self.bytes_a), len(self.bytes_b)
        code_a, code_b = a.copy(), b + 2 * size_a
        code_a[last_a] += size_a
        code_b[last_b] += size_b
        code[np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = code_a
        code[np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)] = code_b
        texts = list(map(self._texts.__getitem__, code.tolist()))
        last = np.searchsorted(cuts, np.cumsum([len(w.encode()) + 1 for w in words]))  # the group that ends each word
        ends = (last_a[last] + last_b[last] + 2).tolist()
        groups = ["".join(texts[i:j]) for i, j in zip([0, *ends], ends)]
        n_groups = np.diff(last, prepend=-1)
        pairs, links, n_pairs = self._pairs_of(a, b, last_a, last_b, n_a, n_b, np.repeat(np.arange(len(words)), n_groups), len(words))
        return np.column_stack([np.diff(last_a[last], prepend=-1), np.diff(last_b[last], prepend=-1), n_groups, n_pairs]), groups, pairs, links

    def _pairs_of(self, a, b, last_a, last_b, n_a, n_b, word, n_words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size, n = len(self.bytes_b), n_a * n_b
        owners, found, times = [], [], []
        # A long run of one character can leave thousands of tokens in a group; its repeats are counted, not written out.
        for g in np.flatnonzero(n > 4096).tolist():
            (ids_a, times_a), (ids_b, times_b) = (np.unique(x[last[g] + 1 - k[g]:last[g] + 1], return_counts=True)
                                                  for x, last, k in ((a, last_a, n_a), (b, last_b, n_b)))
            found.append((ids_a[:, None] * size + ids_b).ravel())
            times.append((times_a[:, None] * times_b).ravel())
            owners.append(np.full(len(found[-1]), word[g]))
        small = n <= 4096
        n, n_b = n[small], n_b[small]
        k, width = _runs(n), np.repeat(n_b, n)
        found.append(a[np.repeat((last_a + 1 - n_a)[small], n) + k // width] * size + b[np.repeat(last_b[small] + 1 - n_b, n) + k % width])
        times.append(np.ones(len(k), "i8"))
        owners.append(np.repeat(word[small], n))
        return _summed(*map(np.concatenate, (owners, found, times)), n_words)


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(path_a, path_b)


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's tokens in both vocabularies, aligned, written to the shared folder.

    ``same`` and ``same_links`` hold the ids of ``path_a`` linked with their counterpart, ``pairs`` and ``pair_links`` all other
    pairs; ``row`` tells rows with equal ids apart.
    """
    bound_batches(docs.sparkSession)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(path_a, path_b)
        size, nothing = len(own.bytes_b), np.zeros(0, "i8")
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part, rows = batch.iloc[at:at + TEXTS_AT_ONCE], []
                for found in own.align([t or "" for t in part["text"]]):
                    if found is None:
                        rows.append((0, 0, 0, 0, "", nothing, nothing, nothing, nothing))
                        continue
                    n_a, n_b, n_groups, groups, pairs, links = found
                    ids = pairs // size
                    same = own.same[ids] == pairs % size
                    rows.append((n_a, n_b, n_groups, int(links.sum()), hashlib.sha256(groups.encode()).hexdigest(),
                                 ids[same], links[same], pairs[~same], links[~same]))
                out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                                                  "same", "same_links", "pairs", "pair_links"])
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy())
                out.insert(0, "row", part["row"].to_numpy())
                yield out

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInPandas(align, _ALIGNED + ", same array<int>, same_links array<long>, pairs array<long>, pair_links array<long>"),
                  "aligned_tokens")


def same_counts(aligned: DataFrame, n_ids: int) -> np.ndarray:
    """For each id of the first vocabulary, how many documents link it with its counterpart."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_ids, "i8")
        for batch in batches:
            if len(batch):
                total += np.bincount(np.concatenate(batch["same"].to_numpy()).astype("i8"), minlength=n_ids)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"id": held, "n": total[held]})

    out = np.zeros(n_ids, "i8")
    for row in aligned.select("same").mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row["id"]] = row["n"]
    return out


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, the number of documents that link it, for all pairs but those of counterparts."""
    return stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")


def link_tokens(docs: DataFrame, path_a: str, path_b: str, in_memory: int = PAIRS_IN_MEMORY) -> DataFrame:
    """Align the texts of ``docs`` in a byte-level vocabulary (``path_a``) and one of pieces (``path_b``), and rate their links by how many documents share them.

    Returns every row's ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its first id, ties included), ``count_sum`` (the pairs' counts over all links) and ``groups_sha256``.
    NULL and empty texts, and those that ``path_b`` doesn't give back byte by byte, have no tokens: zeros and an empty text.

    The ``in_memory`` most frequent pairs are sent to the tasks.  All others are rare, so the join that looks
    them up has no hot keys.
    """
    spark = docs.sparkSession
    size_b, n_ids = len(aligner(path_a, path_b).bytes_b), len(aligner(path_a, path_b).bytes_a)
    aligned = align_documents(docs, path_a, path_b)
    same, counts = same_counts(aligned, n_ids), pair_counts(aligned)
    best = same.copy()
    for row in counts.groupBy(F.floor(F.col("pair") / size_b).alias("id")).agg(F.max("n").alias("n")).collect():
        best[row["id"]] = max(best[row["id"]], row["n"])  # one row for each id of the vocabulary

    # The least count that at most ``in_memory`` pairs reach; counts of counts are few.
    held, least = 0, 1
    for row in counts.groupBy("n").agg(F.count("*").alias("pairs")).orderBy(F.desc("n")).toLocalIterator():
        held += row["pairs"]
        if held > in_memory:
            least = row["n"] + 1
            break
    frequent = counts.where(F.col("n") >= least).orderBy("pair").toPandas()
    sent = spark.sparkContext.broadcast((same, best, frequent["pair"].to_numpy("i8"), frequent["n"].to_numpy("i8")))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same, best, pairs, times = sent.value
        for batch in batches:
            rows = []
            for ids, links, own, own_links in zip(batch["same"], batch["same_links"], batch["pairs"], batch["pair_links"], strict=True):
                at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
                known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                n, n_links = times[at[known]], own_links[known]
                rows.append((int(links[same[ids] == best[ids]].sum() + n_links[n == best[own[known] // size_b]].sum()),
                             int((same[ids] * links).sum() + (n * n_links).sum()), own[~known], own_links[~known]))
            yield pd.concat([batch[_columns], pd.DataFrame(rows, columns=["n_best", "count_sum", "rest", "rest_links"], index=batch.index)], axis=1)

    _columns = [c.split()[0] for c in _ALIGNED.split(", ")]
    rated = stored(aligned.mapInPandas(rate, _ALIGNED + ", n_best long, count_sum long, rest array<long>, rest_links array<long>"), "rated_links")
    most = spark.createDataFrame(pd.DataFrame({"id": np.arange(n_ids), "most": best}))
    rare = (counts.where(F.col("n") < least).withColumn("id", F.floor(F.col("pair") / size_b))
            .join(F.broadcast(most), "id").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best")))
    rest = (rated.select("row", F.explode(F.arrays_zip("rest", "rest_links")).alias("r"))
            .select("row", F.col("r.rest").alias("pair"), F.col("r.rest_links").alias("links")).join(rare, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("rest_best"),
                                F.sum(F.col("n") * F.col("links")).alias("rest_sum")))
    return rated.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rest_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rest_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
