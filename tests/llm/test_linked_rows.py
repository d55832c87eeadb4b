"""Conversation trie, vector near-duplicates and ranked search against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from splitlens.llm import prefix_trie, ranked_search, similar_vectors

TURNS = "conv_id bigint, turn bigint, role string, text string"


def trie_of(conversations, splices):
    """Nodes as tuples, from whole rebuilt conversations."""
    built = {c: tuple(conversations.get(base, [])[:head] + own[head:]) for c, own in conversations.items() for base, head in [splices(c)]}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in built.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children.update(node[:-1] for node in members if node)
    for node, found in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * words
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return Counter(
        (min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
         digest(c for c in found if len(built[c]) == len(node)))
        for node, found in members.items()
    )


def checksum(c):
    return c - c % 20, zlib.crc32(str(c).encode()) % 4


def table(spark, tmp_path, name, rows, kind):
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_trie_equals_one_of_rebuilt_conversations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_TURNS", 4)
    pick = random.Random(3)
    conversations = {
        c: [(pick.choice(["user", "assistant", ""]), pick.choice(["hi", "hi  there\n", "", "no"])) for _ in range(pick.choice([1, 2, 3, 5]))]
        for c in [*range(-3, 45), 100, 101, 2**60] if c != 20  # 20 would lend its opening turns
    }
    conversations[7] = [("user", "hi")] * 60
    rows = [(c, k, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    folder = table(spark, tmp_path, "conversations", [*rows, (None, 0, "user", "lost")], TURNS)
    # A remainder keeps the sign of its dividend.
    rule = lambda c: (c - int(math.fmod(c, 20)), checksum(c)[1]) if c < 0 else checksum(c)
    found = Counter(map(tuple, prefix_trie.conversation_trie(spark, folder).collect()))
    assert found == trie_of(conversations, rule)


def test_trie_of_large_groups_and_of_nothing(spark):
    copies = spark.range(9000).selectExpr("id as conv_id", "0L as turn", "'user' as role", "'a b c' as text", "id as depth", "id as node")
    whole = spark.range(9000).selectExpr("id as conv_id", "id as base_id", "0L as head")
    found = {r.depth: r for r in prefix_trie.prefix_trie(copies, whole).collect()}
    assert set(found) == {0, 1} and found[0].saved_tokens == found[1].saved_tokens == 3 * 8999
    assert found[1].ends_sha256 == hashlib.sha256(",".join(map(str, range(9000))).encode()).hexdigest()
    assert prefix_trie.prefix_trie(copies.limit(0), whole.limit(0)).count() == 0


def test_trie_notices_equal_fingerprints_of_different_turns(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PRIME", 3)
    rows = spark.createDataFrame([(c, 0, "user", str(c)) for c in range(200)], TURNS)
    with pytest.raises(PySparkException, match="share a fingerprint"):
        prefix_trie.prefix_trie(rows, rows.selectExpr("conv_id", "conv_id as base_id", "0L as head")).collect()


def components(rows, threshold):
    usable = [k for k, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    part, links = list(range(len(rows))), [0] * len(rows)
    for i in usable:
        for j in usable:
            (_, v, a), (_, w, b) = rows[i], rows[j]
            if i != j and a == b and len(v) == len(w) and np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)) >= threshold:
                links[i] += 1
                part = [part[i] if p == part[j] else p for p in part]
    least = {p: min(rows[k][0] for k in range(len(rows)) if part[k] == p) for p in part}
    return Counter((row[0], links[k], least[part[k]], row[0] == least[part[k]]) for k, row in enumerate(rows))


@pytest.mark.parametrize("tile", [2048, 7])
def test_vectors_link_like_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(similar_vectors, "TILE", tile)
    numbers = np.random.default_rng(5)
    centres = numbers.normal(size=(6, 24))
    near = [c + numbers.normal(size=24) * s for c in centres for s in np.linspace(0, 0.3, 15)]
    rows = [[v.tolist(), int(k % 2)] for k, v in enumerate(near)]
    rows += [rows[3]] * 4 + [[rows[3][0], None], [None, 1], [[], 1], [[0.0] * 24, 1], [[math.nan] * 24, 1], [[math.inf] * 24, 1], [[None, *[1.0] * 23], 1]]
    # Exactly at the threshold, and another length.
    rows += [[[1.0, 0.0, 0.0, 0.0], 1], [[49.0, 9.0, 3.0, 3.0], 1], [[7.0], 1], [[9.0], 1], [[-9.0], 1]]
    rows = [(1000 - k, *row) for k, row in enumerate(rows)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 as x", "2 as tile")
    assert Counter(map(tuple, similar_vectors.near_duplicate_vectors(vectors).collect())) == components(rows, 0.98)
    assert similar_vectors.near_duplicate_vectors(vectors.limit(0)).count() == 0


def ranking(docs, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, found, found.total()) for doc_id, found in held if found]
    total, result = sum(n for *_, n in held), []
    for item_id, text in queries:
        scores = []
        for doc_id, found, n in held:
            length, score = 50 + 50 * n * len(held) // total, 0
            for term in set(terms(text)) & set(found):
                holders = sum(term in other for _, other, _ in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 20 * length))
            scores.append((-score, doc_id))
        result += [(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(result)


def test_ranking_equals_scores_of_all_documents(spark):
    pick = random.Random(8)
    words = [w + str(k) for k in range(40) for w in ("Zoë", "İx", "ab", "AB")] + ["the"] * 40
    text = lambda n: pick.choice([" ", "-", "\n"]).join(pick.choices(words, k=n))
    docs = [(k, text(pick.choice([1, 4, 30, 200]))) for k in range(400)] + [(500, None), (501, ""), (502, "?!"), (503, text(300_000))]
    docs += [(600 + k, "ab1 ab2") for k in range(30)] + docs[:3]
    queries = [(k, text(pick.choice([1, 6, 25]))) for k in range(20)] + [(30, "ab1 AB2 the"), (31, None), (32, "unheard"), (33, "")]
    made = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3).selectExpr("*", "1 as score", "2 as terms")
    asked = spark.createDataFrame(queries, "item_id bigint, text string").selectExpr("*", "1 as rank")
    assert sorted(map(tuple, ranked_search.best_documents(made, asked, 10).collect())) == ranking(docs, queries, 10)
    assert ranked_search.best_documents(made.limit(0), asked).count() == 0
    assert ranked_search.best_documents(made, asked.limit(0)).count() == 0
