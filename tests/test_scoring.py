"""Lexicon scoring: fixed cases, and a brute-force comparison."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from posttone.operators.enrich import label_text
from posttone.operators.lexicon import Lexicon, lexicon_entries
from posttone.operators.scoring import lexicon_scorer
from posttone.schemas import LEXICON_SCHEMA

# A small hand-set lexicon for the tests: word, polarity, subjectivity,
# intensity, is_modifier.
TEST_LEXICON = [
    ("awful", -1.0, 1.0, 1.0, False),
    ("bad", -0.7, 0.7, 1.0, False),
    ("best", 1.0, 0.3, 1.0, False),
    ("brilliant", 0.9, 1.0, 1.0, False),
    ("broken", -0.5, 0.4, 1.0, False),
    ("easy", 0.4, 0.8, 1.0, False),
    ("excellent", 1.0, 1.0, 1.0, False),
    ("good", 0.7, 0.6, 1.0, False),
    ("lovely", 0.6, 0.8, 1.0, False),
    ("pleasant", 0.7, 0.9, 1.0, False),
    ("poor", -0.5, 0.6, 1.0, False),
    ("quick", 0.3, 0.5, 1.0, False),
    ("rude", -0.6, 0.8, 1.0, False),
    ("slow", -0.3, 0.4, 1.0, False),
    ("stupid", -0.8, 1.0, 1.0, False),
    ("really", 0.2, 0.2, 1.2, True),
    ("very", 0.2, 0.3, 1.3, True),
]

CASES = [
    ("very", 0.2, 0.3),
    ("very excellent", 1.0, 1.0),
    ("really very good", 0.91, 0.78),
    ("not very good", -0.2692, 0.4615),
    ("never slow", 0.15, 0.4),
    ("Not a pleasant visit.", -0.35, 0.9),
    ("The charger isn't good.", -0.35, 0.6),
    ("Very slow login, broken search.", -0.445, 0.46),
    ("Oh brilliant, it froze again.", 0.9, 1.0),
    ("Good screen, poor battery.", 0.1, 0.6),
    ("", 0.0, 0.0),
    (None, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.prepare(spark.createDataFrame(TEST_LEXICON, LEXICON_SCHEMA))


def _score(spark, lexicon, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    out = label_text(df, ["id"], lexicon_scorer(lexicon)).orderBy("id").collect()
    return [(r["polarity"], r["subjectivity"], r["label"]) for r in out]


def test_fixed_cases(spark, lexicon):
    got = _score(spark, lexicon, [t for t, _, _ in CASES])
    for (text, pol, sub), (gp, gs, _) in zip(CASES, got):
        assert (gp, gs) == (pol, sub), text


def test_labels_follow_rounded_polarity(spark, lexicon):
    got = _score(spark, lexicon, ["Good screen, poor battery.", "very excellent", "awful"])
    assert [g[2] for g in got] == ["neutral", "positive", "negative"]


def test_lexicon_collisions(spark):
    rows = [
        ("Good", 0.9, 0.1, 1.0, False),
        ("good", 0.5, 0.5, 1.0, False),
        (" Awful", -0.2, 0.2, 1.0, False),
        ("AWFUL ", -0.4, 0.4, 1.0, False),
        ("so-so", 0.1, 0.1, 1.0, False),
    ]
    got = {
        r["word"]: r["polarity"]
        for r in lexicon_entries(spark.createDataFrame(rows, LEXICON_SCHEMA)).collect()
    }
    # normal form wins; otherwise the least stored word by code points
    assert got == {"good": 0.5, "awful": -0.2, "so-so": 0.1}


def _round(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def brute_force(tokens, lex):
    """Direct statement of the scoring rules, one post at a time."""
    negators = {"no", "not", "never"}

    def neg(tok):
        return tok is not None and (tok in negators or tok.endswith("n't"))

    def at(i):
        return tokens[i] if 0 <= i < len(tokens) else None

    pols, subs = [], []
    for i, tok in enumerate(tokens):
        if tok not in lex:
            continue
        p, s, inten, is_mod = lex[tok]
        if is_mod and at(i + 1) in lex:
            continue
        prev = at(i - 1)
        modified = prev in lex and lex[prev][3]
        start = i - 1 if modified else i
        before, before2 = at(start - 1), at(start - 2)
        negated = neg(before) or (before is not None and len(before) == 1 and neg(before2))
        k = 1.0
        if modified:
            k = 1.0 / lex[prev][2] if negated else lex[prev][2]
        tp = min(max(p * k, -1.0), 1.0)
        if negated:
            tp = tp * -0.5
        ts = min(s * k, 1.0)
        pols.append(_round(Decimal(repr(round(tp, 6))), "0.000001"))
        subs.append(_round(Decimal(repr(round(ts, 6))), "0.000001"))
    if not pols:
        return 0.0, 0.0
    n = len(pols)
    return float(_round(sum(pols) / n, "0.0001")), float(_round(sum(subs) / n, "0.0001"))


WORDS = [w for w, *_ in TEST_LEXICON] + ["not", "no", "never", "isn't", "a", "x", "the", "it"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12), min_size=1, max_size=25))
def test_matches_brute_force(spark, lexicon, posts):
    lex = {w: (p, s, i, m) for w, p, s, i, m in TEST_LEXICON}
    got = _score(spark, lexicon, [" ".join(t) for t in posts])
    for tokens, (gp, gs, _) in zip(posts, got):
        assert (gp, gs) == brute_force(tokens, lex), tokens


def test_no_python_in_scoring_plan(spark, lexicon):
    df = spark.createDataFrame([(1, "very good")], "id bigint, text string")
    plan = label_text(df, ["id"], lexicon_scorer(lexicon))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS + ["very", "really"]), max_size=15), min_size=1, max_size=30))
def test_scores_in_range_and_independent_of_partitioning(spark, lexicon, posts):
    rows = [(i, " ".join(t)) for i, t in enumerate(posts)]
    df = spark.createDataFrame(rows, "id bigint, text string")
    results = []
    for parts in (1, 7):
        scored = label_text(df.repartition(parts), ["id"], lexicon_scorer(lexicon))
        results.append(sorted(tuple(r) for r in scored.select("id", "polarity", "subjectivity", "label").collect()))
    assert results[0] == results[1]
    for _, pol, sub, _ in results[0]:
        assert -1.0 <= pol <= 1.0 and 0.0 <= sub <= 1.0
