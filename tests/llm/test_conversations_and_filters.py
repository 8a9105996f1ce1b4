"""The prefix tree of conversations and the filter audit, against brute force.

All turns and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from posttone.llm.filter_audit import filter_interactions, packed_outcomes, unpacked_outcomes
from posttone.llm.perfect_hash import PerfectHash
from posttone.llm.prefix_trie import numbered_turns, prefix_trie

WORD = re.compile("[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string, depth string, a int"
DOCS = "doc_id long, text string, lang string, fails string, content int"
LABELS = "doc_id long, quality int, toxic int, part string"


def _conversations() -> list[tuple]:
    """Few distinct turns, so that openings are shared at every depth."""
    draw = random.Random(3)
    rows = []
    for conv in range(80):
        for turn in range(draw.choice((1, 2, 3, 6))):
            text = draw.choice(("Hello there", "hello  there", "", None, "日本 ok", "x " * 50))
            rows.append((conv, None if turn == 0 and conv % 2 else turn, draw.choice(("user", None)), text, "clash", 1))
    rows += [(90 + i, t, "user", f"same {t}", "clash", 1) for i in range(30) for t in range(4)]
    return [*rows, rows[5], (200, 1, "a", "b", "clash", 1), (201, 1, "ab", "", "clash", 1), (None, 0, "user", "no id", "clash", 1)]


def _tree(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            digest = hashlib.md5(f"{len(role or '')}:{role or ''}{text or ''}".encode()).hexdigest()
            turns[conv].append((-1 if turn is None else turn, digest, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        words = len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(own) - 1) * words
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(own), len(node), above, len(own), len(children[node]), leaves[node], saved[node], digest))
    return out


@pytest.mark.parametrize("top_rows", [3, 20, 10_000])
def test_prefix_trie_equals_brute_force(spark, top_rows):
    """The tree is the same however much of it belongs to the top."""
    rows = _conversations()
    turns = numbered_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    found = prefix_trie(turns, top_rows).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _tree(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(7, 1, "k", 3), (7, 2, "m", 4), (8, 1, None, 0), (9, 1, "k", 3)]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, position int, content string, words long"))
    root = found.where("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (7, 3, 1, 1, 3)
    assert root.ends_sha256 == hashlib.sha256(b"8").hexdigest()


def test_prefix_trie_of_no_rows_is_empty(spark):
    assert prefix_trie(numbered_turns(spark.createDataFrame([], TURNS))).collect() == []


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_perfect_hash_fills_all_slots_and_knows_its_keys(size):
    keys = np.random.default_rng(1).integers(0, 1 << 63, (size, 2)).astype(np.uint64)
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(size)) and len(table) == size
    assert (table.find(keys + np.uint64(1)) == -1).all()


def _texts() -> list[str | None]:
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("Ka", "LO", "mé", "tri", "so", "日") for b in "abcdefghijklmnopqrst"]
    texts = [" ".join(draw.sample(words, k) + draw.choices(words, k=r)) for k, r in [(99, 0), (100, 0), (100, 25), (110, 40)] * 8]
    texts += [t.lower() for t in texts[:8]] + [t + draw.choice(("#", " | ", "\n&", "")) for t in texts[:16]]
    return [*texts, *texts[:6], None, "", " \t", "A" * 9, "long " * 30_000]


def test_filter_interactions_equal_brute_force(spark):
    texts = _texts()
    docs = [(i, t, ("en", None, "", "de")[i % 4], "clash", 1) for i, t in enumerate(texts)]
    labels = [(i, (1, 0, None)[i % 3], int(i % 5 == 0), "clash") for i in range(0, len(texts), 2)]
    labels.append((0, 0, 0, "clash"))
    flags = {}
    for i, quality, toxic, _ in labels:
        old = flags.get(i, (False, False))
        flags[i] = (old[0] or quality == 1, old[1] or toxic == 1)
    seen, masks = set(), Counter()
    for i, text, lang, *_ in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        masks[lang or "", fails + "E" * (text in seen), *flags.get(i, (False, False))] += 1
        seen.add(text)
    expected, shares = {}, Counter()
    for part in {m[0] for m in masks}:
        own = {m[1:]: n for m, n in masks.items() if m[0] == part}
        for order in map("".join, permutations("ABCDE")):
            left = sum(own.values())
            for step, letter in enumerate(order):
                out = {m: n for m, n in own.items() if letter in m[0] and not set(order[:step]) & set(m[0])}
                removed = sum(out.values())
                left -= removed
                shares[part, letter] += removed
                expected[part, order, step + 1] = (
                    left,
                    removed,
                    sum(n for m, n in own.items() if letter in m[0]) - removed,
                    sum(n for m, n in own.items() if m[0] == letter),
                    sum(n for m, n in out.items() if m[1]),
                    sum(n for m, n in out.items() if m[2]),
                )
    found = filter_interactions(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)
    ).collect()
    assert len(found) == len(expected) == 3 * 600
    for row in found:
        part, order, step, *figures = row
        assert tuple(figures) == (*expected[part, order, step], shares[part, order[step - 1]])


def test_repeated_rows_and_null_ids_count_as_copies(spark):
    rows = [(4, "t"), (4, "t"), (None, "t"), (None, "u")]
    docs = spark.createDataFrame([(i, t, "en", "", 0) for i, t in rows], DOCS)
    found = filter_interactions(docs, spark.createDataFrame([], LABELS)).where("filter_order = 'EABCD' and step = 1")
    assert [(r.kept, r.removed) for r in found.collect()] == [(2, 2)]


def test_no_documents_give_no_parts(spark):
    empty = spark.createDataFrame([], DOCS)
    assert filter_interactions(empty, spark.createDataFrame([], LABELS)).collect() == []


def test_packed_fields_hold_very_large_counts():
    """Sums of many documents stay in their fields, also next to full ones."""
    orders, numbers = packed_outcomes(3)
    removed, total = unpacked_outcomes(2**62 * numbers[0b111] + 5 * numbers[0b010], 3)
    assert total == 2**62 + 5
    assert removed[:, 0].tolist() == [2**62 + 5 * (order[0] == 1) for order in orders.tolist()]
