"""Removal of repeated byte strings, against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from posttone.llm import byte_repeats
from posttone.llm.byte_repeats import without_earlier_bytes
from posttone.llm.previous_factors import previous_factors
from posttone.llm.shared_keys import SharedKeys

SCHEMA = "doc_id long, text string, n_bytes string, _ranges int, bytes string"


def _texts() -> list[str | None]:
    draw = random.Random(8)

    def prose(size: int) -> str:
        return "".join(draw.choices("abc é日\n", k=size))

    base = [prose(draw.choice((20, 99, 100, 101, 400, 900))) for _ in range(40)]
    passage = prose(130)
    base += [f"{prose(30)}{passage}{prose(k)}{passage[5:]}" for k in range(25)]
    return [*base, *base[:6], "a" * 500, "ab" * 300, "a" * 100, "a" * 99, None, "", passage, base[2] * 3]


def _expected(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple]:
    """By comparing all strings of all documents."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            string = data[i : i + window]
            if string in seen:
                gone[i : i + window] = True
            seen.add(string)
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), int(gone.sum()), int(np.diff(np.append(0, gone)).clip(0).sum()), left)
    return out


def _found(df, window=100, **options) -> list[tuple]:
    rows = without_earlier_bytes(df, window=window, **options).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    return [(r[0], (*r[1:4], bytes(r[4]))) for r in rows.collect()]


@pytest.mark.parametrize("window, common", [(100, 20_000), (70, 20_000), (100, 3)])
def test_removed_bytes_equal_brute_force(spark, window, common):
    """Also where most keys count as very common."""
    rows = list(enumerate(_texts()))
    df = spark.createDataFrame([(i, t, "clash", 1, "clash") for i, t in rows], SCHEMA).repartition(4)
    found = _found(df, window, common=common)
    assert len(found) == len(rows) and dict(found) == _expected(rows, window)


def test_long_texts_are_cut_into_slices_without_loss(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "PIECE_BYTES", 1000)
    texts = [t or "" for t in _texts()]
    rows = [(0, "".join(texts[:50])), (1, "".join(texts[30:])), (2, "".join(texts[10:40]))]
    found = {}
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    one = np.full(1, 255, np.uint8)
    known = byte_repeats.SharedKeys(one, np.zeros(1, np.int64), np.full(1, 8), np.empty(0, np.uint64))
    for region in byte_repeats._regions(iter([batch]), 100, 1 << 20, known):
        for row in region.to_pylist():
            for i in range(row["start"], row["start"] + row["length"] - 99):
                assert found.setdefault((row["doc_id"], i), row["shard"]) == row["shard"]
    strings = {(d, i): t.encode()[i : i + 100] for d, t in rows for i in range(len(t.encode()) - 99)}
    assert set(found) == set(strings)
    by_string = {}
    assert all(by_string.setdefault(strings[place], shard) == shard for place, shard in found.items())


def test_rows_with_the_same_id_or_none(spark):
    """Rows written twice are one document; other texts under the id come after it."""
    text, other = "".join(random.Random(1).choices("abcdef", k=300)), "x" + "".join(random.Random(2).choices("abcdef", k=300))
    rows = [(5, text), (5, text), (9, text), (7, other), (7, other + "!"), (None, text), (None, None)]
    df = spark.createDataFrame([(i, t, "", 0, "") for i, t in rows], SCHEMA)
    removed = sorted((str(i), n, gone) for i, (n, gone, _, _) in _found(df))
    assert removed[:2] == [("5", 300, 0), ("5", 300, 0)]
    assert {gone for _, _, gone in removed[2:4]} == {0, 301}
    assert removed[4:] == [("9", 300, 300), ("None", 0, 0), ("None", 300, 0)]


def test_empty_table(spark):
    assert _found(spark.createDataFrame([], SCHEMA)) == []


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
@pytest.mark.parametrize("order", [16, 23, 100])
def test_previous_factors_equal_brute_force(letters, order):
    data = "".join(random.Random(order).choices(letters, k=260)) * 2
    places = np.array([i for i in range(len(data) - order + 1) if i % 3])
    best = []
    for n, i in enumerate(places):
        lengths = [next((k for k in range(order) if data[i + k] != data[j + k]), order) for j in places[:n]]
        best.append(max(lengths, default=0))
    found = previous_factors(np.frombuffer(data.encode(), np.uint8), places, order)
    assert found.tolist() == best


def test_counting_tasks_get_equal_shares_of_the_keys():
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefgh ", k=2000)) for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    shares = np.zeros(4, np.int64)
    for counts in byte_repeats._string_keys(iter([batch]), 100, 4):
        for task, keys in zip(counts.column("task").to_pylist(), counts.column("keys").to_pylist()):
            shares[task] += len(keys) // 8
    assert shares.min() > 0.8 * shares.mean()


def test_copies_of_one_text_are_one_row_each():
    """Even where each string of the text counts as very common."""
    text = "".join(random.Random(3).choices("abcdefgh ", k=400))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "text": [text] * 50})
    keys = [byte_repeats._spread(found[3]) for found in byte_repeats._slices(batch.column("text"), 100)]
    everything = SharedKeys(np.array([255], np.uint8), np.array([0]), np.array([8]), np.unique(np.concatenate(keys)))
    rows = pa.Table.from_batches(byte_repeats._regions(iter([batch]), 100, 4, everything))
    copies = rows.filter(rows.column("bytes").is_null())
    assert rows.num_rows - copies.num_rows == 301
    assert sorted(copies.column("doc_id").to_pylist()) == list(range(1, 50))
    assert set(copies.column("length").to_pylist()) == {400}
