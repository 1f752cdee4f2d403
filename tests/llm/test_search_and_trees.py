"""Ranked search and the prefix tree against plain versions, and the toxicity network on texts it hasn't seen."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keepwise.llm import jobs, ranked_search, toxicity
from keepwise.llm.prefix_trie import prefix_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is not None, v) for v in r])


def term_counts(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, queries, k: int) -> list[tuple]:
    """Score every document for every query."""
    docs = [(i, term_counts(t)) for i, t in docs if i is not None]
    n, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    found_in, out = Counter(t for _, c in docs for t in c), []
    for item, text in set(queries):
        scores = []
        for doc, counts in docs:
            length = 75 + 25 * counts.total() * n // total if total else 0
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * found_in[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * length))
                        for t, times in term_counts(text).items() if counts[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return ordered(out)


@pytest.mark.parametrize("stride, entries", [(4096, 4_000_000), (16, 100)])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, stride, entries):
    monkeypatch.setattr(ranked_search, "_STRIDE", stride)
    monkeypatch.setattr(ranked_search, "INDEX_ENTRIES", entries)
    draw = random.Random(stride)
    some = "a b c d e f É ü,g x-y Zq".split() + [f"w{n}" for n in range(40)]
    docs = [(i if i % 50 else None, " ".join(draw.choices(some, k=draw.choice([0, 1, 5, 40])))) for i in range(600)]
    docs += [(1000, None), (1001, "w1 " * 30_000), (1002, "w1 w2"), (1003, "w1 w2")]
    queries = [(j, " ".join(draw.choices(["A", "b", "é", *some], k=12))) for j in range(20)]
    queries += [(3, None), (None, "a b"), (4, ""), (4, "w1"), (4, "w1")]
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("other")).repartition(3),
        spark.createDataFrame(queries, "item_id long, text string").withColumn("query", F.lit(1)), k=5)
    assert ordered(found.collect()) == plain_ranking(docs, queries, 5)


def test_queries_in_several_blocks_rank_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 11} w{i % 3}") for i in range(200)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(10)], "item_id long, text string")
    whole = ordered(ranked_search.rank_documents(docs, queries).collect())
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK_BYTES", 20)
    assert ordered(ranked_search.rank_documents(docs, queries).collect()) == whole


def test_ranking_without_documents_or_queries(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "long, text string"
    items = docs.toDF("item_id", "text")
    assert ranked_search.rank_documents(spark.createDataFrame([], f"doc_id {none}"), items).count() == 0
    assert ranked_search.rank_documents(docs, spark.createDataFrame([], f"item_id {none}")).count() == 0


def plain_tree(turns) -> list[tuple]:
    """Rebuild every conversation and gather its openings."""
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(rows)] for conv, rows in stored.items()}
    rebuilt = {}
    for conv in own:
        head = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(own.get(conv - conv % 5, [])[:head] + own[conv][head:])
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in rebuilt.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below)
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if rebuilt[c] == node)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return ordered(out)


TURNS = "conv_id long, turn long, role string, text string"


def tree(turns):
    conv = F.col("conv_id")
    return prefix_tree(turns, conv - conv % 5, F.crc32(conv.cast("string").cast("binary")) % 9)


def test_tree_matches_rebuilt_conversations(spark):
    draw = random.Random(5)
    # Made-up turns: missing values, equal turn numbers, repeated rows, and one conversation that spans several tasks.
    rows = [(conv, draw.choice([None, *range(12)]), draw.choice(["user", "assistant", None]),
             draw.choice(["x", "é", "", None, "zz"])) for conv in range(60) for _ in range(draw.choice([0, 1, 3, 9, 12]))]
    rows += [(7, i // 2, "user", f"long{i % 3}") for i in range(900)] + [(None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("other"))
    assert ordered(tree(turns).collect()) == plain_tree(rows)


def test_tree_of_equal_conversations_and_of_none(spark):
    rows = [(conv, turn, "user", "same") for conv in range(0, 3000, 5) for turn in range(2)]
    assert ordered(tree(spark.createDataFrame(rows, TURNS)).collect()) == plain_tree(rows)
    assert tree(spark.createDataFrame([], TURNS)).count() == 0


def test_windows_cover_long_texts_without_gaps_or_repeats(monkeypatch):
    monkeypatch.setattr(toxicity, "_STRETCH", 3)
    for n in (0, 1, 31, 32, 33, 79, 80, 81, 103, 104, 105, 152, 153, 500):
        listed = [f"w{i}" for i in range(n)]
        apart = [" ".join(part[i] for i in w if i >= 0) for part in toxicity.words(" ".join(listed)) if part
                 for w in toxicity.cut_windows(toxicity.np.arange(len(part)))]
        starts = range(0, max(n - toxicity.WINDOW, 0) + toxicity.STEP, toxicity.STEP) if n else []
        whole = [" ".join(listed[s:s + toxicity.WINDOW]) for s in starts if s == 0 or s + 8 < n]
        assert apart == whole


def test_toxic_documents_are_told_apart_unseen(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    found = jobs.score_document_toxicity(spark, sf_medium)
    assert found.count() == docs.count()
    seen = found.where("held_out").join(labels, "doc_id").join(docs, "doc_id").where("lang = 'en'").toPandas()
    assert seen.predicted[seen.toxic == 1].mean() > 0.8
    assert seen.predicted[seen.toxic == 0].mean() < 0.05


def test_toxicity_of_odd_rows(spark):
    # Made-up texts; "foul" marks the toxic ones.
    rows = [(i, " ".join(["plain words", "foul thing"][i % 2:][:1] * (1 + i % 9))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    odd = [(1, None), (2, ""), (None, "plain words"), (4, "foul thing"), (4, "foul thing"), (5, "plain words " * 150_000)]
    scored = toxicity.score_toxicity(spark.createDataFrame(odd, "doc_id long, text string")
                                     .withColumn("score", F.lit("other")).coalesce(1), model).collect()
    assert [r["text"] for r in scored] == [t for _, t in odd]
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert scored[0]["score"] == scored[1]["score"] < 0.5 < scored[3]["score"] == scored[4]["score"]
    assert scored[5]["score"] < 0.5
    none = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs, none).where("score between 0 and 1").count() == 200
