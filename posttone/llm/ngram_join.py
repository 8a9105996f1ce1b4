"""Near-duplicate texts by a vertically partitioned n-gram Jaccard join.

Texts are sets of word n-grams.  All n-grams stand in one global order, the
order of their hashes, which is cut into fragments; a fragment holds its part
of every set.  Fragments count on their own, and sums per set or per pair of
sets give exact sizes of intersections:

1. Equal sets form one class, so copies are never compared.
2. Each fragment finds the n-grams that several classes have.  Linked sets must
   share some of the first three tenths of their n-grams in the global order, so
   only these are sent at first.  A class without enough of them goes, by a
   filter of bounded size that lets some too many through but drops none too many.
   Of the others, whole sets are sent, and must share the threshold's part.
3. Two linked sets share one of their rarest n-grams, in a prefix whose length
   follows from the threshold.  Sets are first compared with a few
   representatives of each such n-gram.  In a large group of near copies this
   connects nearly all without forming all pairs.
4. All other pairs that share a prefix n-gram, and which no links connect so
   far, are then compared, unless sketches of the sets show that they differ too
   much.  No pair that could change a component is left out.

N-grams and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from posttone.llm.components import connected_components
from posttone.llm.tables import (
    broadcast_if_small,
    filter_bytes,
    firsts,
    kept,
    packed,
    pieces,
    run_positions,
    run_sums,
    text_bytes,
    unpacked,
)
from posttone.llm.words import combine, find_words, sequence_hashes, word_hashes

# N-grams that one fragment is sized for; they must fit a Python worker.
FRAGMENT_GRAMS = 1_500_000
# Representatives of each prefix n-gram in the first comparison.
REPRESENTATIVES = 8
# 64-bit words of a set's sketch, which tells most unlike sets apart.
SKETCH_WORDS = 16
_SEGMENTS = "fragment int, grams binary, counts binary, classes binary, sizes binary"


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``n_shingles`` is the size of the text's set of ``n``-word shingles, A-Z in
    lower case.  A shorter text has its whole word sequence as one shingle; one
    without words, or null, has an empty set and links with nothing.  Two texts
    link when 100 * intersection >= ``percent`` * union.  ``component_id`` is
    the smallest id that links reach, the text's own included.  Repeated rows
    are kept; rows with a null id take part like others, but no component is
    named after them unless it has no other id.  Other columns are ignored.
    """
    named = _grouped(docs, id_column, text_column, n, percent)
    least = (
        named.where("component is not null")
        .groupBy("component")
        .agg(F.min("doc_id").alias("component_id"))
    )
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row of each group that links of ``near_duplicates`` connect.

    It is the one with the smallest id, null last; of different texts with that
    id, a hash decides.  Rows equal in id and text count as one, also if they
    have no words; of these, the one with the least other columns stays.
    """
    key = F.xxhash64(id_column, text_column)
    named = kept(_grouped(docs, id_column, text_column, n, percent).select("doc_id", "row_key", "component"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    chosen = named.where("component is not null").groupBy("component").agg(first.alias("row_key"))
    rows = named.groupBy("row_key").agg(F.count("*").alias("n"), F.count("component").alias("grouped"))
    rows = rows.join(chosen.select("row_key", F.lit(True).alias("chosen")), "row_key", "left")
    # Most rows are neither copies nor repeated, and only pass by.
    stays = F.coalesce("chosen", F.col("grouped") == 0)
    marked = rows.select(F.col("row_key").alias("_key"), stays.alias("_stays"), "n").where("n > 1 or not _stays")
    marked = broadcast_if_small(marked.drop("n"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("_key"))
    single = keyed.join(marked, "_key", "left_anti").select("row")
    repeated = keyed.join(marked.where("_stays"), "_key").groupBy("_key").agg(F.min("row").alias("row")).select("row")
    return single.unionByName(repeated).select("row.*")


def _grouped(docs: DataFrame, id_column: str, text_column: str, n: int, percent: int) -> DataFrame:
    """Each row's ``doc_id, row_key, n_shingles, component``.

    ``row_key`` is a hash of id and text.  ``component`` tells groups apart
    whatever their ids are; it is null for a text without words.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("row_key"),
    )
    size = text_bytes(texts)
    fragments = size // (6 * FRAGMENT_GRAMS) + 1
    signatures = texts.mapInArrow(
        lambda batches: _signatures(batches, n), "doc_id long, row_key long, n_shingles long, class long"
    )
    signatures = kept(signatures)

    def shared(pick: Callable) -> GroupedData:
        segments = texts.select("text").mapInArrow(
            lambda batches: _set_segments(batches, n, fragments, pick), _SEGMENTS
        )
        return (
            segments.groupBy("fragment")
            .applyInArrow(
                lambda table: _shared_grams(table, fragments),
                "part int, classes binary, sizes binary, counts binary, grams binary, uses binary",
            )
            .groupBy("part")
        )

    width = filter_bytes(size) // fragments + 1
    promising = shared(lambda sizes, classes: _prefix_lengths(sizes, percent)).applyInArrow(
        lambda table: _promising(table, percent, fragments, width), "part int, bits binary"
    )
    bits = np.zeros((fragments, width), np.uint8)
    for row in promising.collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(bits)
    sets = shared(lambda sizes, classes: np.where(_passes(classes, known.value), sizes, 0)).applyInArrow(
        lambda table: _candidates(table, percent),
        "class long, size long, grams binary, prefix array<long>, alone long, sketch array<long>",
    )
    labels = _class_components(kept(sets), percent)
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))
    return signatures.join(labels, "class", "left").select(
        "doc_id", "row_key", "n_shingles", component.alias("component")
    )


def _shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text end to end, set sizes, and a
    hash of each set."""
    words = find_words(texts, lower=True)
    hashes = word_hashes(words)
    runs = sequence_hashes(hashes, n)
    sets = []
    for start, count in zip(firsts(words.counts).tolist(), words.counts.tolist()):
        if count >= n:
            grams = np.sort(runs[start : start + count - n + 1])
            sets.append(grams[np.concatenate([[True], grams[1:] != grams[:-1]])])
        else:
            sets.append(sequence_hashes(hashes[start : start + count], count) if count else runs[:0])
    sizes = np.array([len(x) for x in sets], np.int64)
    grams = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    mixed = combine(grams, np.full(len(grams), n, np.uint64))
    classes = combine(run_sums(mixed, sizes), sizes.astype(np.uint64)).view(np.int64)
    return grams, sizes, classes


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        _, sizes, classes = _shingle_sets(batch.column("text"), n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("row_key"), pa.array(sizes), pa.array(classes)],
            ["doc_id", "row_key", "n_shingles", "class"],
        )


def _cut(grams: np.ndarray, lengths: np.ndarray, fragments: int):
    """Sorted sets cut at the fragments' borders: for each fragment with rows,
    its number, the sets that have n-grams there, their counts, the n-grams."""
    of = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(of.astype(np.uint16 if fragments < 65536 else np.uint32), kind="stable")
    of, owner, grams = of[order], owner[order], grams[order]
    borders = np.concatenate([[0], np.flatnonzero(np.diff(of)) + 1, [len(of)]]) if len(of) else []
    for lo, hi in zip(borders, borders[1:]):
        new = np.flatnonzero(np.diff(owner[lo:hi])) + 1
        starts = np.concatenate([[0], new])
        yield int(of[lo]), owner[lo + starts], np.diff(np.append(starts, hi - lo)), grams[lo:hi]


def _prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's first n-grams hold a tenth of the set, or more, in
    common with any linked set."""
    return np.minimum(sizes - -(-sizes * percent // 100) + -(-sizes // 10), sizes)


def _place(classes: np.ndarray, parts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    code = classes.view(np.uint64)
    return (code % np.uint64(parts)).astype(np.int64), (code // np.uint64(parts) % np.uint64(8 * width)).astype(np.int64)


def _passes(classes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    part, bit = _place(classes, *bits.shape)
    return (bits[part, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def _promising(table: pa.Table, percent: int, parts: int, width: int) -> pa.Table:
    """The filter's bits for classes that share enough of their prefix.

    A linked set can be smaller by the threshold, and its tenth with it.
    """
    classes, _ = unpacked(table.column("classes"), "int64")
    sizes, _ = unpacked(table.column("sizes"), "int64")
    counts, _ = unpacked(table.column("counts"), "int64")
    names, first, at = np.unique(classes, return_index=True, return_inverse=True)
    shared = np.bincount(at, counts, len(names))
    enough = np.maximum(sizes[first] * percent // 1000, 1)
    bits = np.zeros(8 * width, bool)
    bits[_place(names[shared >= enough], parts, width)[1]] = True
    part = table.column("part")[0].as_py()
    return pa.table(
        {"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])}
    )


def _set_segments(
    batches: Iterator[pa.RecordBatch], n: int, fragments: int, pick: Callable
) -> Iterator[pa.RecordBatch]:
    """Each distinct set's first n-grams, as many as ``pick`` says, by fragment."""
    for batch in pieces(batches, "text"):
        grams, sizes, classes = _shingle_sets(batch.column("text"), n)
        _, one = np.unique(classes, return_index=True)
        one.sort()
        start, sizes, classes = firsts(sizes)[one], sizes[one], classes[one]
        lengths = pick(sizes, classes)
        grams = grams[run_positions(start, lengths)]
        rows = [
            (f, part.tobytes(), counts.astype(np.int32).tobytes(), classes[who].tobytes(), sizes[who].tobytes())
            for f, who, counts, part in _cut(grams, lengths, fragments)
        ]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])],
                ["fragment", "grams", "counts", "classes", "sizes"],
            )


def _shared_grams(table: pa.Table, parts: int) -> pa.Table:
    """Of one fragment: the n-grams that two classes or more have, by class.

    Rows are packed by parts, each of which holds some of the classes.
    """
    classes, _ = unpacked(table.column("classes"), "int64")
    sizes, _ = unpacked(table.column("sizes"), "int64")
    counts = unpacked(table.column("counts"), "int32")[0].astype(np.int64)
    grams, _ = unpacked(table.column("grams"), "uint64")
    _, one = np.unique(classes, return_index=True)
    grams = grams[run_positions(firsts(counts)[one], counts[one])]
    classes, sizes, counts = classes[one], sizes[one], counts[one]
    order = np.argsort(grams)
    ranked = grams[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    uses = np.empty(len(grams), np.int32)
    uses[order] = np.diff(np.append(np.flatnonzero(new), len(grams)))[np.cumsum(new) - 1]
    common = uses > 1
    left = run_sums(common.astype(np.int64), counts)
    grams, uses = grams[common], uses[common]
    part = classes.view(np.uint64) % np.uint64(parts)
    rows = []
    for p in np.unique(part[left > 0]).tolist():
        own = np.flatnonzero((part == p) & (left > 0))
        at = run_positions(firsts(left)[own], left[own])
        rows.append((int(p), *(x.tobytes() for x in (classes[own], sizes[own], left[own], grams[at], uses[at]))))
    names = ["part", "classes", "sizes", "counts", "grams", "uses"]
    columns = list(zip(*rows)) or [()] * 6
    return pa.Table.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, [pa.int32(), *[pa.binary()] * 5])], names
    )


def _candidates(table: pa.Table, percent: int) -> pa.Table:
    """Classes whose shared n-grams are enough for a link, with those n-grams
    and, of these, the ones within the prefix.

    ``alone`` counts the n-grams that no other class has.  ``sketch`` has a bit
    for each slot that an odd number of the shared n-grams fall into.
    """
    classes, _ = unpacked(table.column("classes"), "int64")
    sizes, _ = unpacked(table.column("sizes"), "int64")
    counts, _ = unpacked(table.column("counts"), "int64")
    grams, _ = unpacked(table.column("grams"), "uint64")
    uses, _ = unpacked(table.column("uses"), "int32")
    order = np.argsort(classes, kind="stable")
    at = run_positions(firsts(counts)[order], counts[order])
    grams, uses = grams[at], uses[at]
    names, first = np.unique(classes[order], return_index=True)
    counts = np.add.reduceat(counts[order], first) if len(first) else counts
    sizes = sizes[order][first]
    need = -(-sizes * percent // 100)
    start = firsts(counts)
    rows = []
    for i in np.flatnonzero(counts >= need).tolist():
        lo = start[i]
        own, used = grams[lo : lo + counts[i]], uses[lo : lo + counts[i]]
        # N-grams of no other class come first in the order of rareness.
        room = int(sizes[i] - need[i] + 1 - (sizes[i] - counts[i]))
        rare = np.lexsort((own, used))[:room]
        slots = np.bincount((own % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
        sketch = np.packbits((slots & 1).astype(bool)).view(np.int64)
        alone = int(sizes[i] - counts[i])
        rows.append((int(names[i]), int(sizes[i]), np.sort(own).tobytes(), own[rare].view(np.int64), alone, sketch))
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())]
    columns = list(zip(*rows)) or [()] * 6
    return pa.Table.from_arrays(
        [pa.array(list(x), t) for x, t in zip(columns, kinds)],
        ["class", "size", "grams", "prefix", "alone", "sketch"],
    )


def _class_components(sets: DataFrame, percent: int) -> DataFrame:
    """``class, component`` of every class that links with another."""
    rare = sets.select("class", "size", F.explode("prefix").alias("gram"))
    salt = F.pmod(F.xxhash64("class"), F.lit(REPRESENTATIVES))
    some = rare.groupBy("gram", salt.alias("salt")).agg(
        F.min(F.struct("class", "size")).alias("one"), F.count("*").alias("n")
    )
    some = some.groupBy("gram").agg(F.collect_list("one").alias("others"), F.sum("n").alias("n")).where("n > 1")
    close = F.filter(
        "others",
        lambda x: (x["class"] != F.col("class"))
        & (100 * F.least(x["size"], F.col("size")) >= percent * F.greatest(x["size"], F.col("size"))),
    )
    first = (
        rare.join(some.select("gram", "others"), "gram")
        .select("class", F.transform(close, lambda x: x["class"]).alias("others"))
        .where(F.size("others") > 0)
        .groupBy("class")
        .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
    )
    links = kept(_links(sets, first, percent))
    labels = kept(connected_components(links))

    named = rare.join(labels.withColumnRenamed("node", "class"), "class", "left").select(
        "gram", "class", "size", F.coalesce("component", "class").alias("component")
    )
    # Only n-grams that still occur in several components can add a link.
    open_grams = (
        named.groupBy("gram")
        .agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo < hi")
        .select("gram")
    )
    named = named.join(open_grams, "gram", "left_semi").join(sets.select("class", "alone", "sketch"), "class")
    columns = ("class", "size", "component", "alone", "sketch")
    left = named.select("gram", *(F.col(x).alias(f"{x}_a") for x in columns))
    right = named.select("gram", *(F.col(x).alias(f"{x}_b") for x in columns))
    # Each slot with different bits stands for an n-gram that only one set has.
    apart = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_WORDS))
    rest = (
        left.join(right, "gram")
        .where("component_a < component_b")
        .where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        .where(f"{100 - percent} * (size_a + size_b) >= {100 + percent} * (alone_a + alone_b + {apart})")
        .groupBy(F.col("class_a").alias("class"))
        .agg(F.collect_set("class_b").alias("others"))
    )
    more = _links(sets, rest, percent)
    all_links = links.unionByName(more)
    return connected_components(all_links).withColumnRenamed("node", "class")


def _links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``a, b``: those of the pairs (class, each of others) that reach the
    threshold.  Fragments count partial overlaps, which are summed per pair."""
    total = sets.agg(F.sum(F.octet_length("grams"))).first()[0] or 0
    fragments = total // (8 * FRAGMENT_GRAMS) + 1
    segments = (
        sets.select("class", "size", "grams")
        .join(broadcast_if_small(pairs, "size(others)"), "class", "left")
        .mapInArrow(lambda batches: _pair_segments(batches, fragments), _SEGMENTS + ", pairs binary, others binary")
    )
    counted = segments.groupBy("fragment").applyInArrow(
        lambda table: _overlaps(table, fragments),
        "part int, a binary, b binary, size_a binary, size_b binary, both binary",
    )
    return counted.groupBy("part").applyInArrow(lambda table: _summed(table, percent), "a long, b long")


def _pair_segments(batches: Iterator[pa.RecordBatch], fragments: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "grams"):
        grams, lengths = unpacked(batch.column("grams"), "uint64")
        classes = batch.column("class").to_numpy()
        sizes = batch.column("size").to_numpy()
        others = [np.array(x if x is not None else [], np.int64) for x in batch.column("others").to_pylist()]
        rows = []
        for f, who, counts, part in _cut(grams, lengths, fragments):
            own = [others[i] for i in who.tolist()]
            pairs = np.array([len(x) for x in own], np.int64)
            cells = (part, counts.astype(np.int32), classes[who], sizes[who], pairs, np.concatenate(own))
            rows.append((f, *(x.tobytes() for x in cells)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 6])],
                ["fragment", "grams", "counts", "classes", "sizes", "pairs", "others"],
            )


def _summed(table: pa.Table, percent: int) -> pa.Table:
    """The pairs whose partial overlaps add up to the threshold."""
    a, b, size_a, size_b, both = (
        unpacked(table.column(x), "int64")[0] for x in ("a", "b", "size_a", "size_b", "both")
    )
    _, first, pair = np.unique(combine(a.view(np.uint64), b.view(np.uint64)), return_index=True, return_inverse=True)
    total = np.bincount(pair, both, len(first)).astype(np.int64)
    linked = first[100 * total >= percent * (size_a[first] + size_b[first] - total)]
    return pa.table({"a": a[linked], "b": b[linked]})


def _overlaps(table: pa.Table, parts: int) -> pa.Table:
    """Partial overlaps within one fragment, of all pairs asked for, packed by
    the part that sums up the pair."""
    classes, _ = unpacked(table.column("classes"), "int64")
    sizes, _ = unpacked(table.column("sizes"), "int64")
    counts = unpacked(table.column("counts"), "int32")[0].astype(np.int64)
    grams, _ = unpacked(table.column("grams"), "uint64")
    pairs, _ = unpacked(table.column("pairs"), "int64")
    others, _ = unpacked(table.column("others"), "int64")
    start = firsts(counts)
    order = np.argsort(classes)
    # A class that has no n-gram in this fragment adds nothing to its pairs.
    asked = np.repeat(np.arange(len(classes)), pairs)
    found = np.minimum(np.searchsorted(classes, others, sorter=order), max(len(order) - 1, 0))
    there = classes[order[found]] == others if len(order) else np.zeros(0, bool)
    asked, other = asked[there], order[found[there]]
    by_other = np.argsort(other, kind="stable")
    asked, other = asked[by_other], other[by_other]
    both = np.zeros(len(asked), np.int64)
    borders = np.concatenate([[0], np.flatnonzero(np.diff(other)) + 1, [len(other)]]) if len(other) else []
    for lo, hi in zip(borders, borders[1:]):
        held = grams[start[other[lo]] : start[other[lo]] + counts[other[lo]]]
        for at in range(lo, hi, 4096):
            own = asked[at : min(at + 4096, hi)]
            mine = grams[run_positions(start[own], counts[own])]
            place = np.minimum(np.searchsorted(held, mine), len(held) - 1)
            both[at : at + len(own)] = run_sums((held[place] == mine).astype(np.int64), counts[own])
    some = both > 0
    a, b = asked[some], other[some]
    columns = [classes[a], classes[b], sizes[a], sizes[b], both[some]]
    part = combine(columns[0].view(np.uint64), columns[1].view(np.uint64)) % np.uint64(parts)
    names = np.unique(part)
    cells = [pa.array([x[part == p].tobytes() for p in names], pa.binary()) for x in columns]
    return pa.Table.from_arrays(
        [pa.array(names.astype(np.int32)), *cells], ["part", "a", "b", "size_a", "size_b", "both"]
    )
