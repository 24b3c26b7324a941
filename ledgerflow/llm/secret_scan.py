"""Secrets in texts: known patterns, and literals assigned to sensitive names.

Besides fixed patterns, a text is read as source code or configuration: assignments give
pairs of a name and a literal, names of constants are followed to their literals, and a
literal is a secret if the names it goes by are sensitive and it looks like a credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.tables import read_corpus_table, text_slices

#: Kinds in the order that ties at the same start take. The last is what assignments add.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: A sign of assignment: =, :, :=, =>; not a comparison or a doubled colon.
_SIGN = re.compile(r"(?<![=!<>:+*/%&|^~-])(?::=|=>|=(?![=~])|:(?![:=/]))")
_STRING = r""""(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'"""
#: An unquoted value goes on to white space, a quote, a bracket, a comma, a semicolon, an arrow or the next
#: parameter of an address, whatever other signs it holds.
_VALUE = re.compile(rf"""[ \t]*(?:[rbuf]{{0,2}}(?P<string>{_STRING})|(?P<bare>(?!#)(?:(?!->|&[A-Za-z_][\w.-]*=)[^\s"',;()\[\]{{}}<>])+))""")
_NAME = re.compile(r"[A-Za-z_$][\w$.]*")
#: What people name variables: words, each with a short number at most. Credentials mix letters and digits.
_PLAIN_NAME = re.compile(r"[A-Za-z]*\d{0,3}(?:[_.$]+[A-Za-z]*\d{0,3})*")
_ADDRESS = re.compile(r"[A-Za-z][\w+.-]*://[^\s@]*$")
_JOIN = re.compile(rf"""[ \t]*(?:\+|\.\.|\\\n)?[ \t]*(?P<string>{_STRING})""")

#: How strongly a part of a name speaks of a credential; a literal needs SECRET_SCORE in all.
NAME_SCORES = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3, "apikey": 3,
    "token": 2, "private": 2, "auth": 2, "bearer": 2, "signature": 1, "key": 1, "access": 1, "api": 1, "pass": 2, "pin": 1,
}
SECRET_SCORE = 4
_PLACEHOLDER = re.compile(r"(?i)^(?:\W*|x+|\*+|your.*|.*example.*|change.?me|none|null|true|false|todo|test|dummy|<.*>|\$\{.*\}|\{\{.*\}\}|%.*%)$")


def name_score(name: str) -> int:
    """Sum of the scores of the name's parts, split at signs and at changes to upper case."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(NAME_SCORES.get(part.lower(), 0) for part in dict.fromkeys(parts))


def literal_score(value: str) -> int:
    """How much a literal looks like a credential: no white space, some length, mixed and uneven characters."""
    if len(value) < 8 or re.search(r"\s", value) or _PLACEHOLDER.match(value):
        return -9
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (entropy >= 2.5) + (entropy >= 3.5) + (classes >= 2) + (classes >= 3) - (classes == 1 and value.isalpha())


def assigned_literals(text: str) -> dict[tuple[int, int], set[str]]:
    """Spans of the literals in a text, each with every name that it reaches through assignments.

    ``b = a`` gives the literals of ``a`` the name ``b`` too, in whatever order the two
    stand. Joined strings count one by one under the same name. An unquoted name is a
    literal only if nobody would name a variable so. Of the signs within an unquoted value,
    the first after a sensitive name and the first after another one count, so the time
    taken grows with the length of the text alone.
    """
    spans: dict[str, set[tuple[int, int]]] = {}
    copies: dict[str, set[str]] = {}  # from a constant to the names that take its value
    names: dict[tuple[int, int], set[str]] = {}
    bare_end = 0  # of the last unquoted value; signs within it have values that end there too
    within: set[bool] = set()  # whether the names before signs within that value were sensitive
    for sign in _SIGN.finditer(text):
        end = sign.start()
        while end and text[end - 1] in " \t\"']":
            end -= 1
        start = end
        while start and (text[start - 1].isalnum() or text[start - 1] in "_$.-"):
            start -= 1
        name, low, high, string = text[start:end].strip(".-"), sign.end(), bare_end, None
        if low >= bare_end:
            value = _VALUE.match(text, low)
            if not value:
                continue
            string = value["string"] and value
            low, high = value.span("string" if string else "bare")
            if not string:
                bare_end = high
                within.clear()
        else:
            sensitive = name_score(name) > 0
            if sensitive in within:
                continue
            within.add(sensitive)
        if not name or text[high : high + 1] in ("(", "["):  # a call or a lookup is no literal
            continue
        if string:
            while string:
                low, high = string.span("string")
                names.setdefault((low + 1, high - 1), set()).add(name)
                spans.setdefault(name, set()).add((low + 1, high - 1))
                string = _JOIN.match(text, high)
            continue
        constant = _NAME.fullmatch(text, low, high)
        if constant:
            copies.setdefault(constant[0], set()).add(name)
            if constant[0] not in spans and not _PLAIN_NAME.fullmatch(constant[0]):  # an unquoted word of a configuration file
                names.setdefault((low, high), set()).add(name)
        elif name_score(name) > 1 or not _ADDRESS.match(text[low:high]):  # an address alone is public
            names.setdefault((low, high), set()).add(name)
            spans.setdefault(name, set()).add((low, high))
    for constant in [name for name in spans if name in copies]:
        reached, ahead = set(), [constant]
        while ahead:
            for name in copies.get(ahead.pop(), set()) - reached:
                reached.add(name)
                ahead.append(name)
        for span in spans[constant]:
            names[span] |= reached
    return names


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` in code points, in order; spans of different kinds may overlap."""
    found = [(*match.span(), "hex") for match in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*match.span(), "access") for match in _ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [(*match.span(), "assign") for match in _ASSIGN.finditer(text) if len(match[2]) >= 8]
        found += [
            (*span, "literal")
            for span, names in assigned_literals(text).items()
            if (score := max(map(name_score, names))) and score + literal_score(text[slice(*span)]) >= SECRET_SCORE
        ]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "<secret>") -> str:
    """The text with each run of overlapping spans replaced by a mark; an assignment keeps its name."""
    parts, done = [], 0
    for start, end, kind in spans:
        if kind == "assign":
            start = _ASSIGN.match(text, start, end).start(2)
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Secrets of each ``doc_id, text`` row: counts by kind, a digest of the pattern matches, and all spans.

    A null text counts as empty. Repeated rows and null doc_ids give rows of their own;
    other columns are ignored; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = find_secrets(text or "")
                base = [span for span in spans if span[2] != "literal"]
                kinds = Counter(kind for _, _, kind in spans)
                rows.append((*(kinds[kind] for kind in KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()] * 2, strict=True)]
            names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    found = documents.select("doc_id", "text").mapInArrow(scan, f"doc_id long, {counts}, base_sha256 string, spans string")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal")


def redact_documents(documents: DataFrame) -> DataFrame:
    """Replace the secrets in each text by a mark; columns stay as they are, but n_chars follows the text.

    A null text stays null, and its n_chars as it is.
    """

    @F.arrow_udf(T.StringType())
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array((text and redact(text, find_secrets(text)) for text in texts.to_pylist()), pa.string())

    clean = documents.withColumn("text", cleaned("text"))
    if "n_chars" not in documents.columns:
        return clean
    length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(length, "n_chars"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents of a folder of tables."""
    return scan_documents(read_corpus_table(spark, root, "documents"))
