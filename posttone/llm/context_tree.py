"""Code length of texts by context-tree weighting over bytes.

Each byte is eight binary decisions.  Every decision has a tree of contexts, the
zero to five bytes before it, with a Krichevsky-Trofimov estimate at each node.
A node's weight says how well its own estimate explains the training texts,
compared with the nodes of longer contexts below it; a prediction mixes the
estimates of all lengths by these weights.  Contexts never seen in training are
left out of the mix.

Counts are gathered as runs of six bytes.  Runs with the same last two bytes of
context form a subtree, which one task builds; what lies above has at most
65,536 nodes and is broadcast.  To score texts, chunks of documents ask for the
runs and words they hold, once each, tasks with the parts of the model answer,
and the chunks add up the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttone.llm.tables import firsts, kept, packed, pieces, run_positions, run_sums, text_bytes, unpacked
from posttone.llm.words import Words, find_words, word_hashes

DEPTH = 5
# Bytes of text that ask together, and keys that one task answers for.
CHUNK_BYTES = 32 << 20
PART_KEYS = 4_000_000
_END, _SPACE = 10, 32
_BYTE = np.uint64(8)


def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All runs of DEPTH + 1 bytes as numbers, and each text's count of them.

    A text is its words, joined by one space, and an end; ends also stand for
    the context before its first byte.
    """
    sizes = words.ends - words.starts
    count = np.maximum(run_sums(sizes + 1, words.counts), 1)
    stream = np.full(int((count + DEPTH).sum()), _END, np.uint8)
    text = firsts(count + DEPTH) + DEPTH
    place = np.repeat(text - firsts(run_sums(sizes + 1, words.counts)), words.counts) + firsts(sizes + 1)
    stream[run_positions(place, sizes)] = words.data[run_positions(words.starts, sizes)]
    stream[place + sizes] = _SPACE
    some = words.counts > 0
    stream[(text + count - 1)[some]] = _END
    wide = stream.astype(np.uint64)
    code = wide[: len(wide) - DEPTH].copy()
    for j in range(1, DEPTH + 1):
        code <<= _BYTE
        code |= wide[j : len(wide) - DEPTH + j]
    inner = np.ones(len(code), bool)
    skipped = (text[1:, None] - np.arange(1, DEPTH + 1) - DEPTH).ravel()
    inner[skipped] = False
    return code[inner], count


def _distinct(values: np.ndarray, uses: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often they occur, or the sums of ``uses``."""
    if uses is None:
        values = np.sort(values)
    else:
        order = np.argsort(values)
        values, uses = values[order], uses[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    total = np.diff(np.append(first, len(values))) if uses is None else np.add.reduceat(uses, first) if len(first) else uses
    return values[first], total


def _part_of(keys: np.ndarray, parts: int, of_runs: bool) -> np.ndarray:
    """The task that a key belongs to: words first, then runs by their last two
    bytes of context."""
    if of_runs:
        pair = (keys >> _BYTE) & np.uint64(0xFFFF)
        return ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(parts) + np.uint64(parts)
    return (keys >> np.uint64(20)) % np.uint64(parts)


def _by_part(keys: np.ndarray, parts: int, of_runs: bool) -> Iterator[tuple[int, np.ndarray]]:
    part = _part_of(keys, parts, of_runs).astype(np.uint32)
    order = np.argsort(part, kind="stable")
    names, first = np.unique(part[order], return_index=True)
    for name, own in zip(names.tolist(), np.split(order, first[1:])):
        yield name, own


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up, where it is exact to rounding."""
    y = x + 8
    steps = np.ones_like(y)
    for i in range(8):
        steps *= x + i
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(steps)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimate gives to all decisions of a node."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level:
    """Nodes of one context length.  A key is the context and the bits of the
    next byte so far, with a one before them."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        own = _log_estimate(zeros, ones)
        self.log_weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        self.share = np.exp(own - np.log(2) - self.log_weighted) if below is not None else np.ones(len(own))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return place, (self.keys[place] == keys if len(self.keys) else np.zeros(len(keys), bool))

    def mix(self, keys: np.ndarray, bit: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Probability of each bit, given that of longer contexts (nan: unseen)."""
        place, seen = self.find(keys)
        if not len(self.keys):
            return longer
        zeros, ones = self.zeros[place], self.ones[place]
        own = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        mixed = np.where(np.isnan(longer), own, self.share[place] * own + (1 - self.share[place]) * longer)
        return np.where(seen, mixed, np.nan)


def _keys(grams: np.ndarray, bit: int, length: int) -> np.ndarray:
    context = (grams >> _BYTE) & np.uint64((1 << (8 * length)) - 1)
    so_far = np.uint64(1 << bit) | ((grams & np.uint64(255)) >> np.uint64(8 - bit))
    return context << _BYTE | so_far


def _bit(grams: np.ndarray, bit: int) -> np.ndarray:
    return ((grams >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)


def subtree(grams: np.ndarray, uses: np.ndarray, shortest: int) -> list[Level]:
    """Levels from DEPTH down to ``shortest``, from counted runs."""
    levels: list[Level] = []
    bits = np.concatenate([_bit(grams, b) for b in range(8)])
    weights = np.tile(uses.astype(np.float64), 8)
    for length in range(DEPTH, shortest - 1, -1):
        keys, at = np.unique(np.concatenate([_keys(grams, b, length) for b in range(8)]), return_inverse=True)
        ones = np.bincount(at, weights * bits, len(keys))
        zeros = np.bincount(at, weights * ~bits, len(keys))
        below = None
        if levels:
            deeper = levels[-1]
            up = (deeper.keys >> _BYTE) & np.uint64((1 << (8 * length)) - 1)
            place = np.searchsorted(keys, up << _BYTE | deeper.keys & np.uint64(255))
            below = np.bincount(place, deeper.log_weighted, len(keys))
        levels.append(Level(keys, zeros, ones, below))
    return levels


def log10_probability(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 probability of each run's last byte after the bytes before it."""
    total = np.zeros(len(grams))
    for b in range(8):
        found = np.full(len(grams), np.nan)
        for length, level in zip(range(DEPTH, -1, -1), levels):
            found = level.mix(_keys(grams, b, length), _bit(grams, b), found)
        total += np.log10(np.where(np.isnan(found), 0.5, found))
    return total


def score_texts(
    docs: DataFrame, in_training: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    A text (null: empty), with A-Z in lower case, is the sequence of its words
    and one end, which counts as a token.  The model learns from the rows that
    ``in_training``, a condition on ``doc_id``, holds for.  ``score`` is its log10
    probability of the text; ``bits_per_byte`` the same as a code length.
    ``n_known`` counts tokens that occur in training, ``train_tokens`` all tokens
    there.  ``base_score`` is the text's score under token frequencies, with half
    a count added to each token and to one unknown.  Without training rows, each
    bit costs one bit.  Ids may be null; repeated rows are scored each.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    size = text_bytes(texts)
    parts = size // (40 * PART_KEYS) + 4
    learned = texts.where(F.coalesce(in_training, F.lit(False))).select("text")
    counted = learned.mapInArrow(lambda b: _counts(b, parts), "part int, keys binary, uses binary")
    model = kept(
        counted.groupBy("part").applyInArrow(_added, "part int, keys binary, uses binary, n long, total double")
    )
    words = model.where(F.col("part") < parts).agg(F.sum("n"), F.sum("total")).first()
    ends = learned.count()
    tokens, distinct = int(words[1] or 0) + ends, int(words[0] or 0) + (ends > 0)
    tops = (
        model.where(F.col("part") >= parts)
        .mapInArrow(_tops, "key long, zeros double, ones double, below double")
        .groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).orderBy("key").collect()
    )
    upper = _upper_levels(np.array([tuple(r) for r in tops], np.float64).reshape(-1, 4))
    shared = docs.sparkSession.sparkContext.broadcast(upper)

    chunks = size // CHUNK_BYTES + 1
    chunked = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    asked = chunked.groupBy("chunk").applyInArrow(lambda t: _asked(t, parts), "part int, chunk int, keys binary")
    answers = (
        asked.groupBy("part")
        .cogroup(model.groupBy("part"))
        .applyInArrow(lambda a, m: _answers(a, m, parts, shared.value), "chunk int, part int, keys binary, found binary")
    )
    return (
        chunked.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(
            lambda t, a: _scores(t, a, parts, tokens, distinct, ends),
            "doc_id long, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double, bits_per_byte double",
        )
    )


def _counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
    for batch in pieces(batches, "text"):
        words = find_words(batch.column("text"), lower=True)
        for of_runs, keys in ((False, word_hashes(words)), (True, runs(words)[0])):
            held[of_runs].append(_distinct(keys))
            if len(held[of_runs]) == 32:  # keeps memory bounded
                held[of_runs] = [_distinct(*map(np.concatenate, zip(*held[of_runs])))]
    for of_runs, found in held.items():
        if found:
            keys, uses = _distinct(*map(np.concatenate, zip(*found)))
            for part, own in _by_part(keys, parts, of_runs):
                yield _row(part=part, keys=keys[own], uses=uses[own].astype(np.uint32))


def _row(**cells) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            k: pa.array([v.tobytes()], pa.binary()) if isinstance(v, np.ndarray) else pa.array([v], pa.int32())
            for k, v in cells.items()
        }
    )


def _added(table: pa.Table) -> pa.Table:
    uses = unpacked(table.column("uses"), "uint32")[0].astype(np.int64)
    keys, uses = _distinct(unpacked(table.column("keys"), "uint64")[0], uses)
    row = pa.Table.from_batches([_row(part=table.column("part")[0].as_py(), keys=keys, uses=uses)])
    row = row.append_column("n", pa.array([len(keys)], pa.int64()))
    return row.append_column("total", pa.array([float(uses.sum())]))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each subtree adds to the nodes of one byte of context."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            grams, uses = unpacked(row.column("keys"), "uint64")[0], unpacked(row.column("uses"), "int64")[0]
            level = subtree(grams, uses, 2)[-1]
            keys, at = np.unique(level.keys & np.uint64(0xFFFF), return_inverse=True)
            sums = [np.bincount(at, x, len(keys)) for x in (level.zeros, level.ones, level.log_weighted)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int64)), *map(pa.array, sums)], ["key", "zeros", "ones", "below"]
            )


def _upper_levels(nodes: np.ndarray) -> list[Level]:
    one = Level(nodes[:, 0].astype(np.uint64), nodes[:, 1], nodes[:, 2], nodes[:, 3])
    keys, at = np.unique(one.keys & np.uint64(255), return_inverse=True)
    return [one, Level(keys, *(np.bincount(at, x, len(keys)) for x in (one.zeros, one.ones, one.log_weighted)))]


def _asked(table: pa.Table, parts: int) -> pa.Table:
    chunk = table.column("chunk")[0].as_py()
    found: dict[bool, list[np.ndarray]] = {False: [], True: []}
    for batch in pieces(table.select(["text"]).to_batches(), "text"):
        words = find_words(batch.column("text"), lower=True)
        found[False].append(_distinct(word_hashes(words))[0])
        found[True].append(_distinct(runs(words)[0])[0])
    rows = []
    for of_runs, keys in found.items():
        keys = _distinct(np.concatenate(keys))[0]
        rows += [_row(part=part, chunk=chunk, keys=keys[own]) for part, own in _by_part(keys, parts, of_runs)]
    return pa.Table.from_batches(rows)


def _answers(asked: pa.Table, model: pa.Table, parts: int, upper: list[Level]) -> pa.Table:
    """For each chunk's keys: counts of words, log10 probabilities of runs."""
    schema = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("found", pa.binary())])
    if not asked.num_rows:
        return schema.empty_table()
    keys, lengths = unpacked(asked.column("keys"), "uint64")
    known, uses = unpacked(model.column("keys"), "uint64")[0], unpacked(model.column("uses"), "int64")[0]
    every, at = np.unique(keys, return_inverse=True)
    if asked.column("part")[0].as_py() >= parts:
        found = log10_probability(every, subtree(known, uses, 2) + upper)
    else:
        place = np.minimum(np.searchsorted(known, every), max(len(known) - 1, 0))
        found = np.where(known[place] == every, uses[place], 0) if len(known) else np.zeros(len(every))
    columns = [asked.column("chunk"), asked.column("part"), asked.column("keys").cast(pa.binary())]
    return pa.Table.from_arrays([*columns, packed(found.astype(np.float32)[at], lengths)], schema=schema)


def _scores(texts: pa.Table, answers: pa.Table, parts: int, tokens: int, distinct: int, ends: int) -> pa.Table:
    def table_of(of_runs: bool) -> tuple[np.ndarray, np.ndarray]:
        own = answers.filter(pa.array((answers.column("part").to_numpy() >= parts) == of_runs))
        keys, found = unpacked(own.column("keys"), "uint64")[0], unpacked(own.column("found"), "float32")[0]
        order = np.argsort(keys)
        return keys[order], found[order].astype(np.float64)

    known_words, uses = table_of(False)
    known_runs, logs = table_of(True)
    below = np.log10(tokens + 0.5 * (distinct + 1))
    out = []
    for batch in pieces(texts.select(["doc_id", "text"]).to_batches(), "text"):
        words = find_words(batch.column("text"), lower=True)
        count = uses[np.searchsorted(known_words, word_hashes(words))] if len(words.starts) else np.empty(0)
        grams, sizes = runs(words)
        score = np.add.reduceat(logs[np.searchsorted(known_runs, grams)], firsts(sizes))
        base = run_sums(np.log10(count + 0.5) - below, words.counts) + np.log10(ends + 0.5) - below
        out.append(
            pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_tokens": pa.array(words.counts + 1),
                    "n_known": pa.array(run_sums((count > 0).astype(np.int64), words.counts) + (ends > 0)),
                    "train_tokens": pa.array(np.full(len(sizes), tokens)),
                    "base_score": pa.array(base),
                    "score": pa.array(score),
                    "bits_per_byte": pa.array(-score * np.log2(10) / sizes),
                }
            )
        )
    return pa.Table.from_batches(out)
