"""Operators that judge each text on its own, against plain versions.
All credentials, addresses and numbers are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from splitlens.llm import personal_data, quality_rules, secret_scan, token_counts, warc
from splitlens.llm.spans import parsed

ODD_TEXTS = [None, "", " \n\t", "a", "word " * 3000, "x" * 50_000, "é中 \U0001f600 a\x0bb\x1cc", "A b\nA b\n\nA b"]


def docs(spark, texts):
    rows = [(k, t, "clash", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n_words string")


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_match_plain_counts(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(rng.choices("a b c# D\n|", k=rng.randint(0, 60))) for _ in range(200)]
    found = quality_rules.judged(docs(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
    for doc_id, *counts, base_failed, kept in found.collect():
        want = plain_counts(texts[doc_id])
        assert tuple(counts) == want, texts[doc_id]
        assert base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (base_failed and kept)
    assert quality_rules.judged(docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize(
    "text, spans",
    [
        ("token=abcdef", "assign:0:12"),
        ("token=abc", ""),
        ('PassWord": "hunter22"', "assign:0:20"),
        ("AKIA" + "A" * 16, "access:0:20"),
        ("f" * 24, "hex:0:24"),
        ('part = "aZ3kd92kdLq1"\ndb_pwd = part', "literal:8:20"),
        ('colour = "aZ3kd92kdLq1"', ""),
        ("Note: the meeting is at ten.", ""),
        (None, ""),
    ],
)
def test_secrets(spark, text, spans):
    rows = docs(spark, [text]).select(secret_scan.secrets(F.col("text")).alias("s"), secret_scan.masked(F.col("text")))
    found, masked = rows.first()
    assert found["spans"] == spans
    assert (masked == text) == (spans == "")


@pytest.mark.parametrize(
    "text, masked",
    [
        ('password = "abcdef!Gh9kLm2"', '[SECRET]"'),
        ('password = "correct horse battery" # x', '[SECRET]" # x'),
        ("token: 'my horse battery'", "token: '[SECRET]'"),
        ("password=abcdef!Gh, user=bob", "[SECRET], user=bob"),
        ("http://x/?token=abcdef12&page=2", "http://x/?[SECRET]&page=2"),
        ('print("Password: " + typed + "!")', 'print("Password: " + typed + "!")'),
    ],
)
def test_secrets_are_masked_to_their_end(spark, text, masked):
    assert docs(spark, [text]).select(secret_scan.masked(F.col("text"))).first()[0] == masked


def plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [("ip", *m.span()) for m in ips if all(int(x) <= 255 for x in m[0].split("."))]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    found += [("card", *m.span()) for m in cards if 14 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [("phone", *m.span()) for m in phones if 10 <= len(digits(m)) <= 15]


def test_personal_data_patterns_match_plain_ones():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("a.@-_1 2+()4,b", k=rng.randint(1, 40)))
        assert sorted(personal_data.pattern_spans(text)) == sorted(plain_personal(text)), text
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_words_that_give_an_entity_away_are_removed(spark):
    filler = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda omega sigma".split()
    rng = random.Random(1)
    around = lambda: " ".join(rng.sample(filler, 6))
    told = [f"{around()} Quizzleton ada@example.org {around()}" for _ in range(6)]
    texts = told + [around() for _ in range(200)] + ODD_TEXTS
    cleaned = [r.text for r in personal_data.sanitised(docs(spark, texts)).orderBy("doc_id").collect()]
    assert all("Quizzleton" not in x and "ada@" not in x and "[EMAIL]" in x for x in cleaned[:6])
    assert cleaned[6:] == texts[6:]
    spans = personal_data.personal_data(docs(spark, told)).first()["spans"]
    assert ("email", told[0].index("ada@"), told[0].index("ada@") + 15) in parsed(spans)
    assert personal_data.personal_data(docs(spark, told).limit(0)).count() == 0


def test_telling_words_are_removed_from_the_whole_text(spark):
    filler = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda omega sigma".split()
    rng = random.Random(2)
    around = lambda n: " ".join(rng.choices(filler, k=n))
    near = [f"Quizzleton {around(60)} Quizzleton ada@example.org {around(60)} Quizzleton" for _ in range(3)]
    far = [f"{around(6)} ada@example.org {around(60)} Quizzleton" for _ in range(6)]
    texts = near + far + [around(9) for _ in range(200)]
    cleaned = [r.text for r in personal_data.sanitised(docs(spark, texts)).orderBy("doc_id").collect()]
    assert not any("Quizzleton" in x for x in cleaned)
    assert cleaned[9:] == texts[9:]


def test_values_that_occur_once_are_judged_with_related_ones(spark):
    filler = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda omega sigma".split()
    rng = random.Random(4)
    around = lambda: " ".join(rng.sample(filler, 6))
    told = [f"{around()} Quizzleton {name}@quizzle.example {around()}" for name in ("ada", "bob", "cyd", "dee", "eve", "flo")]
    alone = f"{around()} Zorbania +1 (212) 555-0100 {around()}"
    listed = f"Plimsoll {' '.join(f'{around()} 10.0.0.{k} Plimsoll' for k in range(5))}"
    texts = [*told, alone, listed] + [around() for _ in range(600)]
    cleaned = [r.text for r in personal_data.sanitised(docs(spark, texts)).orderBy("doc_id").collect()]
    assert not any("Quizzleton" in x for x in cleaned)
    assert "Zorbania" in cleaned[6] and cleaned[7].count("Plimsoll") == 6
    assert cleaned[8:] == texts[8:]


def test_token_counts_match_plain_programming(spark):
    pieces = {bytes([b]): -9.0 for b in range(256)} | {b"th": -4.0, b"the": -5.0, b" the": -5.5, b"he": -4.5, b"aa": -18.0, b"aaa": -20.0}

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            cuts = ((best[k], pieces.get(word[k:end])) for k in range(end))
            best.append(max((b[0] + s, b[1] - 1) for b, s in cuts if s is not None))
        return -best[-1][1]

    texts = ODD_TEXTS[:5] + ODD_TEXTS[6:] + ["the  then\n\n aaaa aaaaa  ", "it's\x1c the\x1f", "  "]
    found = docs(spark, texts).select("doc_id", token_counts.token_count(F.col("text"), pieces)).collect()
    for doc_id, n in found:
        words = regex.findall(token_counts.PRE_TOKEN, texts[doc_id] or "")
        assert n == sum(plain(w.encode()) for w in words), texts[doc_id]
    assert math.isfinite(sum(n for _, n in found))


def test_plain_secrets_under_telling_names():
    # All values are made up.
    for line, secret in (
        ('db_pwd = "sunshineforever"', "sunshineforever"),
        ('pwd = "correct horse battery"', "correct horse battery"),
        ("'smtp_passphrase': 'all lower case words'", "all lower case words"),
    ):
        base, added = secret_scan.secret_spans(line)
        assert not base and [line[start:end] for _, start, end in added] == [secret]
    for line in ('db_pwd = "${DB_PWD_FROM_ENV}"', 'pwd = "<your password here>"', 'colour = "sunshineforever"', 'pwd = "short"'):
        assert secret_scan.secret_spans(line) == ([], [])


def test_fixed_patterns_on_random_texts():
    """The patterns as stated, with their least lengths checked after the match, on texts made of their pieces."""
    pick = random.Random(12)
    pieces = ["password", "API-KEY", "api_key", "Secret", "token", "=", ":", " ", "  ", '"', "'", "AKIA", "ABCDEFGH", "12345678", "abcdef", "0a1b2c", "/+.", "é", "\n", "x"]
    named = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(4000):
        text = "".join(pick.choices(pieces, k=pick.randrange(25)))
        want = [("assign", *m.span()) for m in named.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.secret_spans(text)[0] == want


def test_records_of_other_writers():
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi</p>"
    head = f"WARC/1.0\r\nWARC-Type:response\r\nWARC-Record-ID: <urn:uuid:0>\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    found = warc.parsed(head.encode() + block + b"\r\n\r\n")
    assert (found["page_id"], found["payload"], found["payload_bytes"], found["url"], found["record_id"]) == (None, b"<p>hi</p>", 9, None, "<urn:uuid:0>")
    info = b"software: x\r\n"
    found = warc.parsed(f"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: {len(info)}\r\n\r\n".encode() + info + b"\r\n\r\n")
    assert (found["record_type"], found["payload"]) == ("warcinfo", info)
    with pytest.raises(ValueError, match="digest"):
        warc.parsed(head.replace("Content-Type", "WARC-Payload-Digest: sha1:AAAA\r\nContent-Type").encode() + block + b"\r\n\r\n")
