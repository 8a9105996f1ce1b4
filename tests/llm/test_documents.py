"""Operators on documents, against brute force and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posttone.llm import context_tree, language
from posttone.llm.genetic_packing import pack_documents
from posttone.llm.ngram_join import near_duplicates, without_near_duplicates
from posttone.llm.repeats import without_repeats
from posttone.llm.source_mix import mixed, mixed_documents
from posttone.llm.token_rows import documents_of, pack_rows, token_matrices
from posttone.llm.tokens import default_ranks

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made up: a text that names the vocabulary's special token.
SPECIAL = "a <|endoftext|> b<|endoftext|>\n<|endoftext|"
SCHEMA = "doc_id long, text string, source string, size string, component string, _source int"


def _texts() -> list[str | None]:
    """Random texts with copies, edited copies, shared passages and odd cases."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "mé", "tri", "so") for b in ("n", "ra", "tu", "x,", "日")]
    base = [" ".join(draw.choices(vocabulary, k=draw.choice((3, 40, 120, 400)))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    base += [f"{a}\n{passage}\t{b}" for a, b in zip(base[:10], base[10:20])]
    for text in base[:20]:
        words = text.split()
        words[len(words) // 2] = "edit"
        base.append(" ".join(words))
    return [*base, *base[:5], base[3].upper(), None, "", " \n ", "one", "a b", "a b", "long " * 20000, "x" * 50000, SPECIAL]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("a", "b", None)[i % 3], "clash", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays(spark, docs, texts):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a, "s"), (1, a, "s"), (1, a, "r")]  # repeated, and nothing else like it
    rows += [(2, b, "s"), (3, b + " more", "s"), (3, c, "s"), (4, c + " more", "s")]  # two texts with id 3
    rows += [(None, d, "s"), (None, d + " more", "s"), (None, b, "s")]
    rows += [(5, None, "s"), (5, None, "s"), (6, None, "s"), (7, "", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = [tuple(r) for r in without_near_duplicates(table).collect()]
    own = [x for x in found if x[1] in (d, d + " more")]
    assert len(own) == 1 and own[0][0] is None
    expected = {(1, a, "r"), (2, b, "s"), (3, c, "s"), (5, None, "s"), (6, None, "s"), (7, "", "s")}
    assert len(found) == 7 and set(found) - set(own) == expected
    groups = {r["component_id"] for r in near_duplicates(docs).collect()}
    assert {r["doc_id"] for r in without_near_duplicates(docs).collect()} == groups


def test_repeats_equal_brute_force(docs, texts):
    seen: set[tuple[str, ...]] = set()
    expected = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        keep = [True] * len(words)
        for k, window in enumerate(windows):
            if window in seen:
                keep[k : k + 50] = [False] * 50
        seen.update(windows)
        expected[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in without_repeats(docs).collect()}
    assert found == expected


def test_packing_keeps_all_ids(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs, default_ranks(), capacity=256).orderBy("doc_id", "piece").collect()
    held: dict[int, list] = {}
    for row in rows:
        held.setdefault(row["doc_id"], []).append(row)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert [r["start"] for r in held[i]] == [0, *range((len(ids) - 1) % 256 + 1, len(ids), 256)]
        for row in held[i]:
            part = ids[row["start"] : row["start"] + row["length"]]
            assert (len(part), zlib.crc32(part.tobytes())) == (row["length"], row["ids_crc32"])
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(x for _, x in places[:k]) for k in range(len(places))]
        assert sum(x for _, x in places) <= 256
    bins: list[int] = []  # first fit, largest first
    for length in sorted((r["length"] for r in rows), reverse=True):
        at = next((k for k, used in enumerate(bins) if used + length <= 256), len(bins))
        bins[at:] = [bins[at] + length, *bins[at + 1 :]] if at < len(bins) else [length]
    assert len(sequences) <= len(bins)


def test_matrices_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found: dict[int, list] = {}
    for row in documents_of(token_matrices(docs, default_ranks(), width=128), 128).orderBy("doc_id", "start").collect():
        assert row["start"] == len(found.setdefault(row["doc_id"], []))
        found[row["doc_id"]] += row["ids"]
    assert found == {
        i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 50256] for i, t in enumerate(texts)
    }


def test_best_fit_rows():
    rows = pack_rows(np.array([5, 3, 7, 2, 3]), 10)
    assert sorted(map(sorted, rows)) == [[0, 1], [2, 4], [3]] or len(rows) == 2


def test_mix_reaches_targets(docs, texts):
    rows = mixed(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    by_source = {s: [r for r in rows if r["source"] == s] for s in ("a", "b", None)}
    totals = {s: sum(r["size"] for r in x) for s, x in by_source.items()}
    assert abs(sum(x[0]["target"] for x in by_source.values()) - 1.5 * sum(totals.values())) < 1e-6
    for source, own in by_source.items():
        assert own[0]["target"] <= 2 * totals[source] + 1e-6
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    again = {r["doc_id"]: r["taken"] for r in mixed(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    assert mixed_documents(docs).columns == docs.columns


def test_stretches_of_the_mix_have_the_same_mixture(spark):
    # Made up: 6000 texts of 100 words, a third of them from each source.
    rows = [(i, "word " * 100, "abc"[i % 3]) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Weights 5, 2, 1 share 900,000 words; the first source stops at twice its 200,000.
    shares = {"a": 400_000 / 900_000, "b": 500_000 * 2 / 3 / 900_000, "c": 500_000 / 3 / 900_000}
    targets = {r["source"]: r["target"] / 900_000 for r in mixed(table).select("source", "target").distinct().collect()}
    assert all(abs(targets[s] - shares[s]) < 1e-9 for s in shares)
    order = [r["source"] for r in mixed_documents(table, slot_column="slot").orderBy("slot").collect()]
    for start in range(0, len(order) - 1000, 500):
        part = order[start : start + 1000]
        assert all(abs(part.count(s) / 1000 - share) < 0.05 for s, share in shares.items()), start


def test_language_model_on_unseen_texts(docs):
    draw = random.Random(1)
    kinds = {"aa": ["the", "thing", "with", "ship"], "bb": ["über", "schön", "nicht", "eins"]}
    pairs = [(" ".join(draw.choices(words, k=20)), k) for k, words in kinds.items() for _ in range(60)]
    model = language.train(*map(list, zip(*pairs)))
    unseen = [" ".join(draw.choices(words, k=6)) for words in kinds.values()]
    assert language.logits(model, *language.subwords(pa.array(unseen))).argmax(axis=1).tolist() == [0, 1]
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert len(found) == docs.count()
    blank = docs.where("text is null or trim(text) in ('', '\n')").first()["doc_id"]
    assert (found[blank]["lang_pred"], found[blank]["score"], found[blank]["accepted"]) == ("und", 0.0, False)
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_languages_that_were_not_learned_are_rejected(spark):
    # Made up: three languages, each with words from its own syllables.
    draw = random.Random(3)
    sounds = {"aa": ["tha", "ing", "wer"], "bb": ["sch", "ün", "eit"], "cc": ["ção", "lho", "qui"]}
    words = {k: ["".join(draw.choices(own, k=draw.randint(1, 3))) for _ in range(40)] for k, own in sounds.items()}
    write = lambda kind, length: " ".join(draw.choices(words[kind], k=length))
    for left_out in sounds:
        learned = [k for k in sounds if k != left_out for _ in range(80)]
        model = language.train([write(k, 30) for k in learned], learned)
        kinds = [k for k in sounds for _ in range(40)]
        rows = [(write(k, draw.choice((3, 30, 300))), k) for k in kinds] + [("привет как дела сегодня", left_out)]
        found = language.identify(spark.createDataFrame(rows, "text string, kind string"), model).collect()
        assert all(r["accepted"] == (r["kind"] != left_out) for r in found)
        assert all(r["lang_pred"] == r["kind"] for r in found if r["accepted"])


def test_training_texts_of_repeated_rows(spark):
    rows = [("the same text", "aa")] * 2000 + [(f"text {i}", "bb") for i in range(300)]
    table = spark.createDataFrame(rows, "text string, lang string")
    texts, labels = language.training_texts(table, most=40)
    assert labels.count("aa") == 1 and 0 < labels.count("bb") <= 40 and len(set(texts)) == len(texts)
    assert language.training_texts(table.repartition(7), most=40) == (texts, labels)


def test_text_scores(docs, texts):
    rows = {r["doc_id"]: r for r in context_tree.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), "\n"] for i, t in enumerate(texts)}
    count = Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    total, distinct = sum(count.values()), len(count)
    for i, own in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert abs(rows[i]["base_score"] - base) < 1e-5 * max(1, -base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(own), sum(count[w] > 0 for w in own))
        assert rows[i]["score"] <= 0 and rows[i]["train_tokens"] == total


def test_next_byte_probabilities_add_up():
    data = np.frombuffer(b"\n\n\n\n\nabracadabra abracadabra\n", np.uint8).astype(np.uint64)
    grams = np.array([int.from_bytes(bytes(data[i : i + 6].astype(np.uint8)), "big") for i in range(len(data) - 5)], np.uint64)
    levels = context_tree.subtree(*np.unique(grams, return_counts=True), 0)
    for context in (b"\n\nabr", b"zzzab", b"qqqqq"):
        every = (int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert abs((10 ** context_tree.log10_probability(every.astype(np.uint64), levels)).sum() - 1) < 1e-9


def test_empty_tables(empty):
    ranks = default_ranks()
    results = [
        near_duplicates(empty), without_near_duplicates(empty), without_repeats(empty), pack_documents(empty, ranks), token_matrices(empty, ranks),
        mixed(empty), language.identify(empty, None), context_tree.score_texts(empty, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * 8
