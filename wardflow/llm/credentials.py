r"""Secrets in texts: rules for known ones, and automata that learn from these what credentials look like.

Three rules find secrets by a cue or a plain form:

- ``assign``: ``password``, ``passwd``, ``secret``, ``token`` or ``api_key``, a colon or equals sign, and a value of 6 or more characters
- ``access``: ``AKIA`` and capitals or digits, 20 or more characters in all
- ``hex``: 24 or more of ``0-9a-f``

What the rules find is a set of labelled credentials.  Each kind's values are laid out as a tree of their prefixes,
over classes of characters.  States of the tree whose continuations don't differ statistically (by Hoeffding's
bound) are merged, which turns the tree into a small probabilistic automaton with loops: the grammar of that
format.  A further automaton learns ordinary words the same way.

Every other run of credential characters is then scored: ``format`` spans are those that an automaton of
credentials explains far better than that of ordinary words.  They stand without a cue, or are too short for a rule.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import bound_batches
from wardflow.sources.tables import stored

KINDS = ("assign", "access", "hex", "format")
#: Distinct credentials of each kind, and ordinary words, that automata are learned from at most.
TRAINING_VALUES = 2000
#: Longer values are searched and scored like all others, but not learned from.
LONGEST_LEARNED = 256
#: Shorter runs are no candidates.
LEAST_LENGTH = 16
#: How much likelier the format of credentials must be than that of words, as a natural logarithm.
LEAST_RATIO = 14.0
#: How sure a difference between two states must be to keep them apart.
ALPHA = 0.05
#: What a character costs that ordinary words never have at that place.
_NEVER = math.log(1e-4)

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_LENGTH)
#: A word of letters or a number; what mixes them may be a credential itself.
_WORD = re.compile(r"(?<!\w)(?:[^\W\d_]{4,}+|[0-9]{4,}+)(?!\w)")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")

Span = tuple[str, int, int]


def _classes() -> dict[str, tuple[str, float]]:
    """Each credential character's class and the log of one over that class's size."""
    out = {c: (c, 0.0) for c in "+/_.=-"}
    for name, members in (("0", "0123456789"), ("a", "abcdef"), ("g", "ghijklmnopqrstuvwxyz"),
                          ("A", "ABCDEF"), ("G", "GHIJKLMNOPQRSTUVWXYZ")):
        out |= {c: (name, -math.log(len(members))) for c in members}
    return out


_CLASS = _classes()
_OTHER = ("?", -math.log(100))


@dataclass
class Automaton:
    """A probabilistic automaton: how often each state was reached, left by each class, and ended in."""

    reached: list[int] = field(default_factory=lambda: [0])
    ended: list[int] = field(default_factory=lambda: [0])
    left: list[dict[str, int]] = field(default_factory=lambda: [{}])
    target: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def add(self, value: str) -> None:
        """Lay ``value`` out in the prefix tree."""
        state = 0
        for char in value:
            self.reached[state] += 1
            name = _CLASS.get(char, _OTHER)[0]
            self.left[state][name] = self.left[state].get(name, 0) + 1
            if name not in self.target[state]:
                self.target[state][name] = len(self.reached)
                self.reached.append(0)
                self.ended.append(0)
                self.left.append({})
                self.target.append({})
            state = self.target[state][name]
        self.reached[state] += 1
        self.ended[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether what follows ``a`` and ``b`` may come from one distribution, all the way down."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.reached[a], self.reached[b]
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for name in self.left[a].keys() | self.left[b].keys():
                if abs(self.left[a].get(name, 0) / n - self.left[b].get(name, 0) / m) > bound:
                    return False
                if name in self.target[a] and name in self.target[b]:
                    open_pairs.append((self.target[a][name], self.target[b][name]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree ``b`` to the state ``a``."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            self.reached[a] += self.reached[b]
            self.ended[a] += self.ended[b]
            for name, n in self.left[b].items():
                self.left[a][name] = self.left[a].get(name, 0) + n
                if name in self.target[a]:
                    open_pairs.append((self.target[a][name], self.target[b][name]))
                else:
                    self.target[a][name] = self.target[b][name]

    def merge(self) -> Automaton:
        """Merge the tree's states from the root on; a state unlike all kept ones is kept."""
        kept = [0]
        while True:
            fringe = [(self.reached[t], s, name) for s in kept for name, t in self.target[s].items() if t not in kept]
            if not fringe:
                return self
            _, source, name = max(fringe)
            state = self.target[source][name]
            match = next((k for k in kept if self._alike(k, state)), None)
            if match is None:
                kept.append(state)
            else:
                self.target[source][name] = match
                self._fold(match, state)

    def log_likelihood(self, value: str, never: float = -math.inf) -> float:
        """Log probability of ``value``; ``never`` for each step that no learned value took."""
        state, total = 0, 0.0
        for char in value:
            name, within = _CLASS.get(char, _OTHER)
            n = self.left[state].get(name)
            if n:
                total += math.log(n / self.reached[state]) + within
                state = self.target[state][name]
            elif never == -math.inf:
                return never
            else:
                total += never + within
        return total + (math.log(self.ended[state] / self.reached[state]) if self.ended[state] else never)


def learn(values: list[str]) -> Automaton:
    """The automaton of some values."""
    tree = Automaton()
    for value in values:
        tree.add(value)
    return tree.merge()


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """What the rules find: kind, start, end and the credential itself."""
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    return found + [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]


@dataclass
class CredentialModel:
    """Automata of credentials by kind, and that of ordinary words."""

    formats: dict[str, Automaton]
    words: Automaton | None = None

    def ratio(self, value: str) -> float:
        """How much better the best format explains ``value`` than words do."""
        if not self.formats or self.words is None:
            return -math.inf
        best = max(a.log_likelihood(value) for a in self.formats.values())
        return best - self.words.log_likelihood(value, _NEVER) if best > -math.inf else best

    def find(self, text: str | None) -> list[Span]:
        """All spans (kind, start, end) of a text, in code points, by start and then by kind as listed."""
        text = text or ""
        spans = [s[:3] for s in known_secrets(text)]
        known, at = sorted((a, b) for _, a, b in spans), 0
        for m in _RUN.finditer(text):
            start = m.start() + len(m[0]) - len(m[0].lstrip("./-_="))
            end = m.end() - (len(m[0]) - len(m[0].rstrip("./-_")))
            value = text[start:end]
            while at < len(known) and known[at][1] <= start:
                at += 1
            if at < len(known) and known[at][0] < end:  # a rule has it already
                continue
            if len(value) >= LEAST_LENGTH and _DIGIT.search(value) and _LETTER.search(value) and self.ratio(value) >= LEAST_RATIO:
                spans.append(("format", start, end))
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def fit(docs: DataFrame) -> CredentialModel:
    """Learn the automata from what the rules find in ``docs``, and from a word of each document.

    Distinct values are drawn by their hash, ``TRAINING_VALUES`` of each kind at most; only these come to the driver.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string, value:string>>")
    def examples(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            text = text or ""
            known = known_secrets(text)
            found = [{"kind": kind, "value": value} for kind, _, _, value in known if len(value) <= LONGEST_LEARNED]
            # The first word from the middle on that is no secret: every document has a say, whatever its length.
            word = next((m[0] for m in _WORD.finditer(text, len(text) // 2)
                         if not any(a < m.end() and m.start() < b for _, a, b, _ in known)), None)
            out.append(found + ([{"kind": "word", "value": word[:LONGEST_LEARNED]}] if word else []))
        return pd.Series(out, dtype=object)

    found = stored(docs.select(F.explode(examples("text")).alias("e")).select("e.*").distinct(), "credentials")

    def drawn(kind: str) -> list[str]:
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(TRAINING_VALUES)
        return [r["value"] for r in rows.collect()]

    values = {kind: drawn(kind) for kind in (*KINDS[:3], "word")}
    words = values.pop("word")
    return CredentialModel({k: learn(v) for k, v in values.items() if v}, learn(words) if words else None)


def secrets(text: Column, model: CredentialModel) -> Column:
    """The spans of a text as an array of kind, start and end; empty for a NULL text."""

    @F.pandas_udf("array<struct<kind:string, start:int, end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in model.find(t)] for t in texts], dtype=object)

    return find(text)
