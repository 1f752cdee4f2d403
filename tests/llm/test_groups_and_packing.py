"""Grouping, searching, rendering and packing against brute force and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from keepwise.llm import bin_packing, components, perspectives, pivot_search, sequences, simhash


def brute_groups(prints, most):
    """Smallest id reachable from each (id, fingerprint) by steps of at most ``most`` bits."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= most:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in prints}


def test_components(spark):
    edges = [(1, 2), (3, 2), (3, 9), (20, 21), (5, 5), (None, 4)] + [(i, i + 1) for i in range(100, 180)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {1: 1, 2: 1, 3: 1, 9: 1, 20: 20, 21: 20} | {i: 100 for i in range(100, 181)}
    assert dict(got) == want and len(got) == len(want)


def test_fingerprints(spark):
    texts = ["A b c d a b c", "one two", None, " \n", "x" * 9, "é É  z\tw"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.simhash & (1 << 64) - 1 for r in simhash.add_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[j:j + 3]) for j in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        assert got[i] == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)), text


@pytest.mark.parametrize("most, crowd", [(2, 200), (2, 3), (3, 4), (1, 2)])
def test_links_match_brute_force(spark, most, crowd, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    chance = random.Random(most)
    centres = [chance.getrandbits(64) for _ in range(12)]
    prints = {0}
    for _ in range(250):
        value = chance.choice(centres)
        for bit in chance.sample(range(64), chance.randint(0, 4)):
            value ^= 1 << bit
        prints.add(value)
    prints = list(enumerate(sorted(prints, key=lambda v: hash((v, most)))))
    nodes = spark.createDataFrame([(i, simhash._signed(v)) for i, v in prints], "node long, simhash long")
    roots = dict(components.connected_components(simhash.link_fingerprints(nodes, most)).collect())
    assert {i: roots.get(i, i) for i, _ in prints} == brute_groups(prints, most)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text, "a"), (1, text, "b"), (7, "something else entirely here", "c"), (8, None, "d"), (9, "", "e"),
            (None, text, "f"), (1, text, "b"), (7, "one id but another text", "g"),
            (None, "only rows without an id", "h"), (None, "only rows without an id", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.simhash for r in got.collect()) == ["b", "c", "d", "g", "h"]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_sequences_round_trip(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    chance = random.Random(1)
    texts = [None, "", "no end " * 3000, *(" ".join(
        " ".join(chance.choices(["sun", "moon", "stars,"], k=chance.randint(2, 25))) + "."
        for _ in range(chance.randint(1, 40))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    for block in (2_000_000, 9_000):
        monkeypatch.setattr(sequences, "BLOCK_TOKENS", block)
        rows = sequences.pack_in_order(docs.coalesce(1), path, capacity=512).collect()
        ids, filled = {}, {}
        for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
            assert r.start == len(ids.setdefault(r.doc_id, []))
            ids[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
            assert len(r.token_ids) == 4 * r.length
            filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
        for i, text in enumerate(texts):
            assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for pieces in filled.values():
            ends = [0, *(a + n for a, n in sorted(pieces))]
            assert ends[:-1] == [a for a, _ in sorted(pieces)] and ends[-1] <= 512
        total = sum(map(len, ids.values()))
        assert len(filled) * (512 - sequences.LONG_SENTENCE / 2) < total + 512 * (total // block + 1)
    assert sequences.pack_in_order(docs.limit(0), path).count() == 0


def test_cuts_cost_least():
    chance = random.Random(2)
    for _ in range(200):
        points = np.cumsum([0, *(chance.randint(1, 9) for _ in range(chance.randint(1, 12)))])
        costs = np.array([0, *(chance.choice([0, 3, 9]) for _ in points[1:])])
        least = [0]
        for j in range(1, len(points)):
            least.append(min(least[i] + 20 - (points[j] - points[i]) + costs[j] for i in range(j)
                             if points[j] - points[i] <= 20))
        cuts = sequences.plan_cuts(points, costs, 20)
        cost = dict(zip(points.tolist(), costs.tolist()))
        assert sum(20 - (b - a) + cost[b] for a, b in zip(cuts, cuts[1:])) == least[-1]


def test_best_fit_decreasing():
    chance = random.Random(4)
    sizes = [chance.randint(1, 64) for _ in range(500)]
    rooms, want = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room = min((r for r in rooms if r >= sizes[i]), default=None)
        rooms.remove(room) if room is not None else None
        rooms.append((64 if room is None else room) - sizes[i])
        want.append(room is None)
    bins = bin_packing.best_fit_decreasing(sizes, 64)
    assert sorted(i for b in bins for i in b) == list(range(500))
    assert sorted(64 - sum(sizes[i] for i in b) for b in bins) == sorted(rooms) and len(bins) == sum(want)


def test_matrix_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = bin_packing.load_ranks(path)
    texts = [None, "", "a b", "long text " * 400, "<|endoftext|>", "é" * 100, "a b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sequence_id int")
    found = {}
    for r in bin_packing.pack_matrix(docs, path, capacity=128).collect():
        ids, places = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(places) == 128 and r.cu_seqlens[0] == 0
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    for i, text in enumerate(texts):
        assert [x for _, part in sorted(found[i].items()) for x in part] == [*encoding.encode_ordinary(text or ""), 50256]
    assert bin_packing.pack_matrix(docs.limit(0), path).count() == 0


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 15)
    monkeypatch.setattr(pivot_search, "CANDIDATE_BLOCK", 100)
    chance = np.random.default_rng(0)
    vectors = [v.tolist() for v in chance.normal(size=(400, 8))]
    vectors[50:90] = [vectors[0]] * 40
    vectors += [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [], [1.0, 2.0], [0.0] * 8]
    rows = spark.createDataFrame([*enumerate(vectors), (None, vectors[1])], "vec_id long, embedding array<float>")
    table = pivot_search.quantize(rows)
    got = pivot_search.largest_products(table.where("id % 10 = 0"), table, k=5).collect()
    whole = {r.id: np.array(r.vector, dtype=object) for r in table.collect()}
    assert len(whole) == len(vectors) - 4
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(sum(whole[q] * v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_perspectives(spark, monkeypatch):
    monkeypatch.setattr(perspectives, "PART_MESSAGES", 4)
    # Chat turns made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None),
             (1, 3, None, "é?"), (1, 300, "ann", "Still here"), (2, 0, "system", "Alone"), (None, None, "ann", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumnsRenamed({})
    got = {(r.conv_id, r.speaker, r.part): r for r in perspectives.rotate_perspectives(rows).collect()}
    assert set(got) == {(1, s, p) for s in ("ann", "bob", "unknown") for p in (0, 1)} | {(None, "ann", 0)}
    first = got[1, "ann", 0]
    assert first.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                          "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\né?<|im_end|>\n")
    assert [first.text[a:b] for a, b in first.train_spans] == ["Hi<|im_end|>\n"]
    assert [got[1, "unknown", 0].text[a:b] for a, b in got[1, "unknown", 0].train_spans] == ["é?<|im_end|>\n"]
    assert (got[1, "bob", 1].n_own, got[1, "ann", 1].n_own, first.n_messages) == (0, 1, 4)
    assert perspectives.rotate_perspectives(rows.limit(0)).count() == 0


def test_perspectives_cut_by_messages(spark, monkeypatch):
    monkeypatch.setattr(perspectives, "PART_MESSAGES", 4)
    # Chat turns made up for this test: no turn numbers, one turn number for all, and a message sent many times.
    turns = [(None, None, "ann", f"m{i}") for i in range(10)] + [(1, 7, "bob", f"m{i}") for i in range(9)] \
        + [(2, 1, "eve", "again")] * 20 + [(3, 900, "eve", "late"), (3, 1, "eve", "early")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = perspectives.rotate_perspectives(rows).collect()
    assert {(r.conv_id, r.part): r.n_messages for r in got} == {
        (None, 0): 4, (None, 1): 4, (None, 2): 2, (1, 0): 4, (1, 1): 4, (1, 2): 1, (2, 0): 1, (3, 0): 2}
    for conv, n in ((None, 10), (1, 9)):
        text = "".join(r.text for r in sorted(got, key=lambda r: r.part) if r.conv_id == conv)
        assert [line for line in text.split("<|im_end|>\n") if line] == [f"<|im_start|>assistant\nm{i}" for i in range(n)]


def test_long_texts_encode_in_parts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole, draw = bin_packing.load_ranks(path), random.Random(1)
    bits = ["a", "Word", "'s", " ", "  ", " " * 24, "\n", "\n\n", "\t", "\r\n", "\x1c", "\x85", "é", "中文", "🙂", "42", "|"]
    monkeypatch.setattr(bin_packing, "MAX_ENCODED", 12)
    for _ in range(3000):
        text = "".join(draw.choices(bits, k=draw.randint(1, 30)))
        assert bin_packing.encode(path, text).tolist() == whole.encode(text, disallowed_special=()), repr(text)
    monkeypatch.setattr(bin_packing, "MAX_ENCODED", 100_000)
    assert len(bin_packing.encode(path, " " * 2_000_000 + "x")) == 2_000_000
    assert len(bin_packing.encode(path, "a" * 2_000_000)) == 500_000
