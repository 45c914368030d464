r"""Personal data in texts, found by anchors and local parsers.

One Aho-Corasick pass finds the anchors of a text: at-signs, plus signs, digits, URL schemes and
words that announce an identifier.  From each anchor a small deterministic parser walks
outwards as far as its grammar goes and checks what it has:

- ``email``: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``
- ``ip``: four numbers of at most 255 with dots between them
- ``card``: 12 to 19 digits, with at most a space or hyphen between two, that pass the Luhn check
- ``phone``: a plus sign, then 9 to 15 digits with ``space ( ) . -`` among them
- ``url``: a scheme, ``://`` and what follows up to white space, quotes or brackets
- ``account``: behind a word such as ``account`` or ``token`` of its own, an identifier of 6 or more characters with a digit that
  isn't a date or range of years; behind ``iban``, an account number whose check digits are right

Matches of one kind don't overlap: as in a left-to-right search, the next one starts after the end
of the last, also if that one failed its check.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("iban", "account", "acct", "passport", "token", "api_key", "apikey", "password", "passwd", "secret", "ssn")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_URL_REST = re.compile(r"[^\s\"'<>|()\[\]{}]*[^\s\"'<>|()\[\]{}.,;:!?]")
# Behind a cue: white space or a sign, maybe with a word for "number" before it.  What was taken is never given back, so
# long white space is read once.
_BEHIND = r"(?![A-Za-z0-9_-])[\"']?+(?:\s*+(?:number|no\.?|nr\.?|id)(?![A-Za-z0-9]))?+\s*+[:=#]?+\s*+[\"']?+"
_IDENTIFIER = re.compile(_BEHIND + r"([A-Za-z0-9](?:[A-Za-z0-9_/+-]*[A-Za-z0-9])?+)", re.I)
_IBAN = re.compile(_BEHIND + r"([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", re.I)
#: A year, a range of years or a date, which texts name behind such words too.
_YEARS = re.compile(r"(?:19|20)[0-9]{2}(?:[-/][0-9]{1,4}){0,2}")
_not_digits = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) <= 3 and int(digits) <= 255


def _iban(text: str) -> bool:
    plain = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for kind, words in (("scheme", SCHEMES), ("cue", CUES)):
        for word in words:
            for form in {word, word.capitalize(), word.upper()}:
                found.add_word(form, (kind, len(word)))
    found.make_automaton()
    return found


_ANCHORS = _anchors()


def find_personal_data(text: str | None) -> list[Span]:
    """All spans (kind, start, end) of a text, in code points, by start and then by kind as listed."""
    text = text or ""
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    last_digit = -2
    for end, (anchor, length) in _ANCHORS.iter(text):
        start = end - length + 1
        if anchor == "digit":
            if start == last_digit + 1:
                last_digit = start
                continue
            last_digit = start
            if start >= done["ip"] and (m := _IP.match(text, start)):
                take("ip", start, m.end(), all(_at_most_255(x) for x in m[0].split(".")))
            if start >= done["card"] and (m := _CARD.match(text, start)):
                digits = _not_digits.sub("", m[0])
                take("card", start, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "plus":
            if start >= done["phone"] and (m := _PHONE.match(text, start)):
                take("phone", start, m.end(), 9 <= len(_not_digits.sub("", m[0])) <= 15)
        elif anchor == "at":
            first = start
            while first > done["email"] and text[first - 1] in _LOCAL:
                first -= 1
            if first < start and (m := _DOMAIN.match(text, start + 1)):
                take("email", first, m.end(), True)
        elif anchor == "scheme":
            if start >= done["url"] and (m := _URL_REST.match(text, end + 1)):
                take("url", start, m.end(), True)
        elif not text[start - 1:start].isalnum() and start >= done["account"]:
            iban = text[start:end + 1].lower() == "iban"
            if m := (_IBAN if iban else _IDENTIFIER).match(text, end + 1):
                take("account", m.start(1), m.end(1), _iban(m[1]) if iban else (
                    len(m[1]) >= 6 and any(c in "0123456789" for c in m[1]) and not _YEARS.fullmatch(m[1])))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None) -> str | None:
    """``text`` with a mark such as ``[EMAIL]`` for each span; overlapping spans become one mark."""
    parts, done = [], 0
    for kind, start, end in find_personal_data(text):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def personal_data(text: Column) -> Column:
    """The spans of a text as an array of kind, start and end; empty for a NULL text."""

    @F.pandas_udf("array<struct<kind:string, start:int, end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t)] for t in texts], dtype=object)

    return find(text)


def without_personal_data(text: Column) -> Column:
    """The redacted text; NULL stays NULL."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return clean(text)
