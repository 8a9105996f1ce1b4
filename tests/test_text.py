"""Cleaning and tokenizing: fixed cases and properties."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from posttone.functions import text as T

CLEAN_CASES = [
    ("Nice one, @sam_9! See https://x.example/a?b=1 #Deal", "nice one see deal"),
    ("HTTP://X.example/a", "http x example a"),
    ("mail bo@shop.example", "mail bo example"),
    ("café naïve", "caf na ve"),
    ("it's it’s", "it's it s"),
    ("@josé hi", "hi"),
    ("awww.so cute", "a cute"),
    ("@www.x.example hi", "hi"),
    ("  :)  ", ""),
    (None, ""),
    ("", ""),
    ("tab\there\nnew line sep", "tab here new line sep"),
]


def _one(spark, value, fn):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(fn(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", CLEAN_CASES)
def test_clean_text_cases(spark, raw, expected):
    assert _one(spark, raw, T.clean_text) == expected


def test_strip_steps(spark):
    # the address starts at the first "www.", so one "a" is left
    assert _one(spark, "awww.so cute", T.strip_urls) == "a  cute"
    assert _one(spark, "a https://x.y/z b", T.strip_urls) == "a   b"
    assert _one(spark, "@sam_9! and @ alone", T.strip_mentions) == " ! and @ alone"
    assert _one(spark, "#Deal #", T.strip_hash_marks) == " Deal  "
    assert _one(spark, "café it’s \U0001F600!", T.strip_symbols) == "caf  it s   "
    assert _one(spark, None, T.strip_urls) is None
    assert _one(spark, "  A\t\tÉ  b \n", T.normalize_space_case) == "a é b"
    assert _one(spark, " \t ", T.normalize_space_case) == ""


def test_tokenize_empty_and_repeats(spark):
    df = spark.createDataFrame([("",), ("a b a",), (None,)], "c string")
    got = [r["t"] for r in df.select(T.tokenize(F.col("c")).alias("t")).collect()]
    assert got == [[], ["a", "b", "a"], []]


ALPHABET = "aZ09' @#:/.\t\nwhtpsé中’_!- "


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=20))
def test_clean_properties(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select("t", T.clean_text(F.col("t")).alias("c"))
    rows = once.select("t", "c", T.clean_text(F.col("c")).alias("cc"), T.tokenize(F.col("c")).alias("k")).collect()
    for r in rows:
        assert re.fullmatch(r"[a-z0-9']*( [a-z0-9']+)*", r["c"]) or r["c"] == ""
        assert r["cc"] == r["c"]
        assert " ".join(r["k"]) == r["c"]
