"""Secrets in texts: fixed patterns, and literals assigned to names that tell of a secret.

Three patterns find passwords or tokens after their usual names, cloud access keys and long
hexadecimal strings. A value that goes on after its match, with a space or a symbol, is added as a
whole. A small lexer adds what they miss: it reads assignments of source and
configuration syntax (``NAME=value``, ``name: "value"``, ``a.b := 'x' + other``) into names,
literals and references. Going backwards through the text, a name that tells of a secret hands
its weight to the literals and names on its right-hand side, and a name handed a weight passes it
on where it was last assigned. So in ``part = "..."`` before ``db_password = part`` the first
literal is found. A literal's score is that weight times how random it looks.

The scan is one pass over each text and needs no shuffle. A null or empty text has no secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.llm.spans import Span, digest, listed, replaced, uncovered

KINDS = ("assign", "access", "hex", "literal")
MASKS = {"assign": "[SECRET]", "access": "[ACCESS_KEY]", "hex": "[HEX_KEY]", "literal": "[SECRET]"}
LEAST_SCORE = 0.5
LEAST_LENGTH = 8

_NAMED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
_USUAL = re.compile(_NAMED, re.ASCII | re.IGNORECASE)
_ASSIGN = re.compile(_NAMED + r"""["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# Whole runs, so a least length finds the same matches as a run of any length checked afterwards.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Ends at white space, a delimiter or the next parameter of a URL.
_BARE = r"""(?:[^\s"'+;,(){}<>\[\]&]++|&(?!(?:amp;)?[\w.-]++=))++"""
_TERM = rf""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|{_BARE}"""
# All of a value after the usual names: up to the closing quote, or as far as it goes without quotes.
_OPEN = r"(?!https?:|[\s$%&,;:(){}<>|\\\[\]])"
_VALUE = re.compile(
    rf"""{_NAMED}(?:"{_OPEN}((?:[^"\\\n]|\\.){{6,}}+)"|'{_OPEN}((?:[^'\\\n]|\\.){{6,}}+)'|["']?(?!https?:)(?=[A-Za-z0-9+/_.=-])((?:{_BARE}|\+)++))""",
    re.ASCII | re.IGNORECASE,
)
_STATEMENT = re.compile(
    rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?\]?[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+((?:{_TERM})(?:[ \t]*+\+[ \t]*+(?:{_TERM}))*+)""",
    re.ASCII,
)
_TERMS = re.compile(_TERM)
_NAME = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
# How surely a name that holds the words tells of a secret.
NAME_WEIGHTS = (
    (re.compile(r"passw(or)?d|passphrase|passwd|pwd|secret|private_?key", re.I), 1.0),
    (re.compile(r"token|api_?key|access_?key|credential|signing_?key", re.I), 0.9),
    (re.compile(r"auth|bearer|session_?key|salt", re.I), 0.6),
)


# Placeholders, addresses, and code between the end of one string and the start of the next.
_TEMPLATE = re.compile(r"^\s|\s$|^\$|\$\{|\{\{|^%|^<|^https?:")


def name_weight(name: str) -> float:
    return next((weight for words, weight in NAME_WEIGHTS if words.search(name)), 0.0)


def randomness(literal: str) -> float:
    """0 to 1 from length and entropy per character; 0 for short ones, templates and texts with spaces."""
    if len(literal) < LEAST_LENGTH or re.search(r"\s|^\$|\$\{|\{\{|^https?:", literal):
        return 0.0
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(bool(re.search(x, literal)) for x in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, entropy / 3) * (1.0 if kinds > 1 else 0.4)


def assigned_literals(text: str, least: float = LEAST_SCORE) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    found: list[Span] = []
    handed: dict[str, float] = {}
    for statement in reversed(list(_STATEMENT.finditer(text)) if "=" in text or ":" in text else []):
        name = statement[1]
        weight = max(handed.pop(name, 0.0), name_weight(name))
        if not weight:
            continue
        for term in _TERMS.finditer(text, *statement.span(2)):
            quoted = term[0][0] in "\"'"
            start, end = term.start() + quoted, term.end() - quoted
            if not quoted and _NAME.fullmatch(term[0]):
                handed[term[0]] = max(handed.get(term[0], 0.0), weight)
            plain = quoted and name_weight(name) == 1 and end - start >= LEAST_LENGTH and not _TEMPLATE.search(text[start:end])
            if plain or weight * randomness(text[start:end]) >= least:
                found.append(("literal", start, end))
    return found


def whole_values(text: str) -> list[Span]:
    """Values of at least six characters after the usual names, whatever characters they hold."""
    return [("literal", *m.span(m.lastindex)) for m in _VALUE.finditer(text) if len(m[m.lastindex]) >= 6]


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed patterns, and the literals that these don't cover whole."""
    first = _USUAL.search(text)
    base = [("assign", *m.span()) for m in _ASSIGN.finditer(text, first.start()) if len(m[1]) >= 6] if first else []
    base += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    base += [("hex", *m.span()) for m in _HEX.finditer(text)]
    values = uncovered(whole_values(text), base) if first else []
    return base, values + uncovered(assigned_literals(text), base + values)


def _scan(column: pa.Array) -> pa.Array:
    rows = []
    for text in column:
        base, added = secret_spans(text.as_py() or "")
        counts = Counter(kind for kind, _, _ in base + added)
        rows.append({f"n_{kind}": counts[kind] for kind in KINDS})
        rows[-1] |= {"base_sha256": digest(listed(base, KINDS)), "spans": listed(base + added, KINDS)}
    counted = [pa.field(f"n_{kind}", pa.int64()) for kind in KINDS]
    return pa.array(rows, pa.struct([*counted, ("base_sha256", pa.string()), ("spans", pa.string())]))


def secrets(text: Column) -> Column:
    """A struct of the counts by kind, the digest of the patterns' spans and all spans."""
    counts = ", ".join(f"n_{kind}: bigint" for kind in KINDS)
    return F.arrow_udf(_scan, f"struct<{counts}, base_sha256: string, spans: string>")(text)


def _mask(column: pa.Array) -> pa.Array:
    texts = (x.as_py() for x in column)
    return pa.array([x and replaced(x, sum(secret_spans(x), []), MASKS) for x in texts], pa.string())


def masked(text: Column) -> Column:
    """The text with every secret replaced by a mark; a null stays null."""
    return F.arrow_udf(_mask, "string")(text)


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts, digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", secrets(F.col("text")).alias("found")).select("doc_id", "found.*")
