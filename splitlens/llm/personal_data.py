"""Personal data in texts: fixed patterns, and words that give away who is meant.

Patterns find e-mail addresses, IPv4 addresses, payment card and phone numbers. Each found value
is a protected entity. A word near it can reveal it even when the value itself is removed, so the
corpus is asked how much a word tells: for entity e and word w,

    disclosure = PMI(e, w) / -log p(e) = log(p(e | w) / p(e)) / -log p(e)

is 1 when the word occurs with that entity only and 0 when it says nothing. Words above
``REMOVE`` are removed and those above ``GENERALISE`` replaced by their kind, provided
that they stand near the entity in ``MIN_CONTEXTS`` different surroundings, so a single text and its
copies prove nothing. They are then removed wherever they stand in a text with that entity, so a
name in its title or signature goes too. Only texts with an entity can change.

Most values occur once or twice, too seldom for that. So values are also taken together in groups that
tell of one person or place: addresses with one local part or one domain, networks of 256 IP addresses,
phone numbers that differ in the last four digits, and cards of one issuer. A group is an entity like any
other, but each text counts as one surrounding, and one more document without the group is assumed for
each word, so few texts prove less. A value whose groups are as rare has no telling words.

The probabilities are shares of all documents, counted over whole texts. Only values, as hashes, and
the words within ``NEAR`` words of them are shuffled. How many documents hold a word, with the entity
and in all, is then counted for those pairs that pass the context test; bitmaps of fixed size let
tasks skip most others, and joins remove the rest, so the counts are exact at any size.

A null or empty text has no personal data. Rows are told apart by id and text together; equal
rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.llm import grams
from splitlens.llm.spans import Span, digest, listed, parsed, replaced
from splitlens.llm.tallies import BITMAP_SLOTS, bitmap
from splitlens.session import work_dir

KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "removed": "", "generalised": "[TERM]"}
NEAR = 8
MIN_CONTEXTS = 3
GENERALISE, REMOVE = 0.8, 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}+")


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ so that long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, each kind on its own."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found = list(emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return found


def hashes(words: list[str]) -> np.ndarray:
    """The hashes that ``grams.word_hashes`` gives for the words, which hold no white space."""
    return grams.word_hashes(np.frombuffer(" ".join(words).encode("utf-8", "replace"), np.uint8)).view(np.int64)


def groups(kind: str, value: str) -> list[str]:
    """What a value without white space has in common with related ones."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        local, domain = value.rsplit("@", 1)
        return [f"local:{local.split('+')[0]}", f"domain:{domain}"]
    return [{"ip": f"ip:{value.rpartition('.')[0]}", "phone": f"phone:{digits[:-4]}", "card": f"card:{digits[:6]}"}[kind]]


def entities(text: str, spans: list[Span]) -> list[list[int]]:
    """Hashes of each span's value, which are even, and of its groups, which are odd."""
    values = ((kind, re.sub(r"\s", "", text[start:end])) for kind, start, end in spans)
    names = [[value, *groups(kind, value)] for kind, value in values]
    found = iter(hashes([x for same in names for x in same]).tolist())
    return [[next(found) & ~1 | (k > 0) for k in range(len(same))] for same in names]


def nearby_words(text: str, spans: list[Span]) -> list[dict]:
    """Per entity and word near it: hashes of both and of the surroundings."""
    rows, seen = [], set()
    spans = sorted(set(spans), key=lambda s: s[1])
    for (value, *related), (_, start, end) in zip(entities(text, spans), spans):
        # A word holds at least one character and a gap; longer ones only make the window shorter.
        low, high = max(0, start - 16 * NEAR), end + 16 * NEAR
        before = [m for m in _WORD.finditer(text, low, start) if m.start() > low or low == 0][-NEAR:]
        after = [m for m in _WORD.finditer(text, end, high) if m.end() < high or high >= len(text)][:NEAR]
        words = [m[0] for m in before + after if not any(s < m.end() and m.start() < e for _, s, e in spans)]
        found = hashes(words).tolist()
        around = hash(tuple(found))
        told = [(value, w) for w in found] + [x for x in dict.fromkeys(product(related, found)) if x not in seen]
        seen.update(told)
        rows += [{"entity": entity, "word": w, "around": around} for entity, w in told]
    return rows


def _find(column: pa.Array) -> pa.Array:
    rows = []
    for text in column:
        text = text.as_py() or ""
        spans = pattern_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        rows.append({f"n_{kind}": counts[kind] for kind in KINDS[:4]})
        base = listed(spans, KINDS)
        rows[-1] |= {"base": base, "base_sha256": digest(base), "near": nearby_words(text, spans) if spans else []}
    near = pa.struct([(name, pa.int64()) for name in ("entity", "word", "around")])
    counted = [(f"n_{kind}", pa.int64()) for kind in KINDS[:4]]
    return pa.array(rows, pa.struct([*counted, ("base", pa.string()), ("base_sha256", pa.string()), ("near", pa.list_(near))]))


def found_entities(text: Column) -> Column:
    counts = ", ".join(f"n_{kind}: bigint" for kind in KINDS[:4])
    near = "array<struct<entity: bigint, word: bigint, around: bigint>>"
    return F.arrow_udf(_find, f"struct<{counts}, base: string, base_sha256: string, near: {near}>")(text)


def _likely(values: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that tasks can run: true for all hashes in a table of one column and for few others."""
    packed = values.sparkSession.sparkContext.broadcast(np.packbits(bitmap(values)))

    def test(found: np.ndarray) -> np.ndarray:
        slot = found & (BITMAP_SLOTS - 1)
        return (packed.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1

    return test


def document_counts(docs: DataFrame, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(entity, word, n): how many rows of ``docs`` (row_key, text) hold each pair of ``pairs``, and each word and entity alone.

    The other column is null for those alone. ``rows`` has the keys of the rows with an entity. Words count
    without case. Some pairs, words and entities that aren't in ``pairs`` are counted too.
    """
    has_entity, told = _likely(rows), _likely(pairs.select("word"))
    paired = _likely(pairs.select(F.col("entity").bitwiseXOR(F.col("word"))))
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, alone, both = [np.zeros(0, np.int64)], [], [np.zeros((2, 0), np.int64)]
            some = has_entity(batch.column(0).to_numpy())
            for k, text in enumerate(grams.texts(batch.column(1))):
                words = grams.word_hashes(np.where(letters[text], text, 32).astype(np.uint8)).view(np.int64)
                words = np.unique(words[told(words)])
                held.append(words)
                if some[k]:
                    text = batch.column(1)[k].as_py() or ""
                    for entity in set(chain(*entities(text, pattern_spans(text)))):
                        alone.append(entity)
                        with_it = words[paired(words ^ entity)]
                        both.append(np.array([np.full(len(with_it), entity), with_it]))
            words, n = np.unique(np.concatenate(held), return_counts=True)
            both = np.concatenate(both, axis=1)
            ones = lambda found: pa.array(np.ones(len(found), np.int64))
            nulls = lambda found: pa.nulls(len(found), pa.int64())
            for columns in (
                (nulls(words), pa.array(words), pa.array(n.astype(np.int64))),
                (pa.array(alone, pa.int64()), nulls(alone), ones(alone)),
                (pa.array(both[0]), pa.array(both[1]), ones(both[0])),
            ):
                yield pa.RecordBatch.from_arrays(list(columns), ["entity", "word", "n"])

    return docs.mapInArrow(count, "entity bigint, word bigint, n bigint").groupBy("entity", "word").agg(F.sum("n").alias("n"))


def places(docs: DataFrame, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(row_key, entity, word, start, end): every place of a word of ``pairs`` in the rows that hold its entity.

    Words inside of an entity have no place of their own. Some other pairs have places too.
    """
    has_entity, paired = _likely(rows), _likely(pairs.select(F.col("entity").bitwiseXOR(F.col("word"))))
    names = ["row_key", "entity", "word", "start", "end"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has_entity(batch.column(0).to_numpy())))
            for row_key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                inside = np.zeros(len(text) + 1, np.int64)
                for _, start, end in spans:
                    inside[start + 1 : end + 1] = 1
                inside = np.cumsum(inside)
                at = np.array([m.span() for m in _WORD.finditer(text)], np.int64).reshape(-1, 2)
                words = hashes([text[start:end] for start, end in at.tolist()])
                free = inside[at[:, 0]] == inside[at[:, 1]]
                at, words = at[free], words[free]
                for entity in set(chain(*entities(text, spans))):
                    k = np.flatnonzero(paired(words ^ entity))
                    if len(k):
                        same = (np.full(len(k), x) for x in (row_key, entity))
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, words[k], at[k, 0], at[k, 1])], names)

    return docs.mapInArrow(find, ", ".join(f"{name} bigint" for name in names))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, counts by kind, base_sha256, spans) of every row of ``docs`` (doc_id, text)."""
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = docs.select("doc_id", "row_key", found_entities(F.col("text")).alias("f"))
    found = found.select("doc_id", "row_key", "f.*").checkpoint()
    rows = found.where("base <> ''").select("row_key")
    texts = docs.select("row_key", "text")

    total = found.count()
    near = found.select(F.explode("near").alias("x")).select("x.*").distinct()
    pairs = near.groupBy("entity", "word").agg(F.count("*").alias("contexts"))
    pairs = pairs.where(F.col("contexts") >= MIN_CONTEXTS).select("entity", "word").checkpoint()
    counts = document_counts(texts, rows, pairs).checkpoint()
    n_word = counts.where("entity IS NULL").select("word", F.col("n").alias("n_word"))
    n_entity = counts.where("word IS NULL").select("entity", F.col("n").alias("n_entity"))
    share = F.col("n_entity") / F.lit(max(total, 1))
    given_word = F.col("n_both") / (F.col("n_word") + F.col("entity").bitwiseAND(1))
    telling = (
        counts.withColumnRenamed("n", "n_both").join(pairs, ["entity", "word"], "left_semi").join(n_word, "word")
        # Even an entity in no other document would need as much; this leaves few rows for the next join.
        .where(given_word >= F.pow(F.col("n_both") / F.lit(max(total, 1)), F.lit(1 - GENERALISE + 1e-9)))
        .join(n_entity, "entity")
        .withColumn("disclosure", F.try_divide(F.log(given_word / share), -F.log(share)))
        .where(F.col("disclosure") >= GENERALISE)
        .select("entity", "word", F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("generalised").alias("kind"))
        .checkpoint()
    )
    added = places(texts, rows, telling).join(telling, ["entity", "word"])
    added = added.groupBy("row_key", "start", "end").agg(F.max("kind").alias("kind"))
    # A row's spans are no more than its own words.
    added = added.groupBy("row_key").agg(F.collect_list(F.concat_ws(":", "kind", "start", "end")).alias("added"))

    def merge(base: pa.Array, added: pa.Array) -> pa.Array:
        both = (parsed(x.as_py()) + parsed(",".join(y.as_py() or [])) for x, y in zip(base, added))
        return pa.array([listed(spans, KINDS) for spans in both], pa.string())

    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.arrow_udf(merge, "string")("base", "added"))
    return found.join(added, "row_key", "left").select(
        "doc_id", "row_key", *(f"n_{kind}" for kind in KINDS[:4]), "base_sha256", spans.alias("spans")
    )


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with its text's personal data replaced by marks and revealing words removed."""
    found = personal_data(docs).where("spans <> ''").select(F.col("row_key").alias("_row"), F.col("spans").alias("_spans"))
    found = found.dropDuplicates(["_row"])

    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), spans.to_pylist())
        return pa.array([replaced(x, parsed(s), MASKS) if x and s else x for x, s in rows], pa.string())

    joined = docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["_row"], "left")
    text = F.arrow_udf(clean, "string")(docs["text"], found["_spans"])
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts, digest of the patterns' spans, and all spans."""
    return personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row_key")
