"""Secrets in texts: credential patterns, and literals assigned to sensitive names.

Source and configuration syntax is read as pairs of a name and a value. Values are string
literals, bare words, names given a value earlier in the text, and sums of these; what a
name stands for is carried on, so ``k = "..."; api_key = k`` finds the literal behind ``k``.
A literal counts as a secret by how sensitive the name is that it reaches and how little it
looks like a word or a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corridorkit.llm.batches import with_text_columns

KINDS = ("assign", "access", "hex", "named")
LEAST_SCORE = 0.5

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# How sensitive a name is, by the words in it.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "secrets": 1.0,
    "token": 1.0, "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "auth": 0.7, "bearer": 0.9, "signature": 0.6,
    "pin": 0.6, "private": 0.5, "access": 0.4, "api": 0.4, "encryption": 0.5, "signing": 0.5, "key": 0.5,
}
PLACEHOLDERS = re.compile(r"(?i)example|change.?me|your|dummy|sample|placeholder|redacted|xxx|\*\*\*|<.*>|\{.*\}|^(none|null|true|false|test|todo)$")

# A name at an assignment: ``name =``, ``"name":``, ``name :=``, ``name =>``; not a comparison.
TARGET = re.compile(r"""(?<![\w.$-])([A-Za-z_][\w.-]*+)["'\]]{0,2}[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+""")
TERM = re.compile(
    r'"(?P<double>(?:[^"\\\n]|\\.)*+)"'
    r"|'(?P<single>(?:[^'\\\n]|\\.)*+)'"
    r"|\$\{?(?P<reference>[A-Za-z_]\w*+)\}?"
    r"""|(?P<bare>[^\s"'`;,(){}\[\]<>$+&|#]++)"""
)
PLUS = re.compile(r"[ \t]*\+[ \t]*")
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


# Values up to this length are kept as text; of longer ones only what their score needs.
JOINED = 4096


class Literal:
    """A value: a string of the document, or parts put together, which it only points to."""

    __slots__ = ("text", "place", "parts", "letters", "quoted", "hollow")

    def __init__(self, text: str | None, place: tuple[int, int] | None, parts: list[Literal], quoted: bool) -> None:
        self.text, self.place, self.parts, self.quoted = text, place, parts, quoted
        self.letters, self.hollow = None, None
        if text is None:
            self.letters = Counter()
            for part in parts:
                self.letters.update(part.counted())
            self.hollow = any(part.is_placeholder() for part in parts)

    def counted(self) -> Counter:
        """How often the value has each character."""
        return Counter(self.text) if self.letters is None else self.letters

    def is_placeholder(self) -> bool:
        """Whether the value stands for one to be filled in."""
        if self.hollow is None:
            self.hollow = bool(PLACEHOLDERS.search(self.text))
        return self.hollow


def joined(parts: list[Literal]) -> Literal:
    """The value that ``parts`` make together."""
    if len(parts) == 1:
        return parts[0]
    short = all(p.text is not None for p in parts) and sum(len(p.text) for p in parts) <= JOINED
    return Literal("".join(p.text for p in parts) if short else None, None, parts, any(p.quoted for p in parts))


def assignments(text: str) -> Iterator[tuple[str, Literal]]:
    """Each assignment of ``text`` as the name and the literal that reaches it."""
    known: dict[str, Literal] = {}
    at = 0
    while target := TARGET.search(text, at):
        at = target.end()
        parts: list[Literal] = []
        while term := TERM.match(text, at):
            kind = term.lastgroup
            value = term[kind]
            if kind == "reference" or kind == "bare" and value in known:
                parts.append(known.get(value) or Literal("", None, [], False))
            elif kind == "bare" and TARGET.match(text, at):
                break  # the next assignment of a line without separators
            else:
                parts.append(Literal(value, term.span(kind), [], kind != "bare"))
            at = term.end()
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        if parts:
            known[target[1]] = value = joined(parts)
            yield target[1], value


def places(value: Literal, seen: set[int]) -> Iterator[tuple[int, int]]:
    """Places in the document that spell ``value``, without parts already ``seen``."""
    waiting = [value]
    while waiting:
        part = waiting.pop()
        if id(part) not in seen:
            seen.add(id(part))
            waiting += part.parts
            if part.place:
                yield part.place


def name_score(name: str) -> float:
    """From 0 to 1, how surely a value of this name is a secret; words of a name add up."""
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in NAME_WORDS.findall(name)))


def literal_score(value: Literal) -> float:
    """From 0 to 1, how little a literal looks like a plain word, a sentence or a placeholder."""
    letters = value.counted()
    size = sum(letters.values())
    if size < 6 or value.is_placeholder() or any(map(str.isspace, letters)):
        return 0.0
    bits = -sum(n / size * math.log2(n / size) for n in letters.values())
    mixed = any(map(str.isdigit, letters)) and any(map(str.isalpha, letters))
    return min(1.0, bits / 4 * (1.0 if mixed else 0.7 if value.quoted else 0.4))


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each secret by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        named, seen, secret = set(), set(), []
        for name, value in assignments(text):
            sensitive = name_score(name)
            if sensitive and sensitive * literal_score(value) >= LEAST_SCORE:
                named.update(places(value, seen))
                secret.append(value)  # its parts stay, so none of their ids is given again
        found += [("named", *place) for place in named]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with ``mark`` for each stretch that spans cover."""
    out, end = [], 0
    for _, a, b in spans:
        if a >= end:
            out += [text[end:a], mark]
        elif b <= end:
            continue
        end = max(end, b)
    return "".join([*out, text[end:]])


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def with_secret_spans(df: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``df`` with the secrets of each whole text, in code points, instead of the text.

    A null or empty text has none. Repeated rows give repeated results; an input column of the
    new one's name is replaced.
    """

    def prepare() -> Callable[[list[str]], tuple[list]]:
        return lambda texts: ([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(x)] for x in texts],)

    return with_text_columns(df, text, T.StructType([T.StructField(name, SPANS)]), prepare)


def redact(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with each secret in ``text`` replaced by ``mark``; every row stays, other columns as they are."""

    def prepare() -> Callable[[list[str]], tuple[list[str]]]:
        return lambda texts: ([redacted(x, secret_spans(x), mark) for x in texts],)

    return with_text_columns(df, text, T.StructType([T.StructField(text, T.StringType())]), prepare).select(*df.columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of pattern matches of each kind, their digest, and all spans as text."""
    found = with_secret_spans(docs.select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "named")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
