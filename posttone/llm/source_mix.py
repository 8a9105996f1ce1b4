"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in shuffled order, form a stream of words that is cut
into equal blocks.  The mix is a schedule of slots.  Slot k stands at the k-th
van der Corput point, and the source whose share of the unit interval holds
that point fills it, so every stretch of the schedule has about the same
mixture.  A source's r-th slot takes its r-th block, starting over at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posttone.llm.tables import kept
from posttone.llm.words import WORD

BLOCK_WORDS = 1000
# Rows that one window of a running sum is sized for.
_RUN_ROWS = 50_000
_CELLS = 12


def mix_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating.  They
    share ``budget`` times all words; no target exceeds ``most`` times its
    source's size, and what is over goes to the others by weight.  The window
    functions sort one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rated = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    rated = rated.withColumn("cap", F.col("source_size") * most)
    # Sources reach their caps in the order of size per weight.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rated = rated.withColumn("level", left / F.sum("weight").over(onward))
    below = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    level = F.first(below, ignorenulls=True).over(whole)
    return rated.withColumn("open", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("open") * F.col("weight"), "cap")).alias("target")
    )


def mixed(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` with ``size, source_size, target, passes`` and ``taken`` added.

    ``size`` counts the text's words (null: 0); ``source_size`` and ``target``
    are those of its source; ``passes`` holds, for each run through
    the source that takes words of the text, the ``slot`` of the schedule where
    they begin and the number of ``words``; ``taken`` is their sum.  A text without words is taken
    0 times.  Rows equal in id and text are told apart by their place only.
    Input columns of the new names are replaced.  Reruns give the same mix.
    """
    new = ["size", "source_size", "target", "passes", "taken"]
    # The input's columns travel in one, so their names meet no others.
    left = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in new]
    docs = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col(source_column).alias("source"),
        F.xxhash64(F.lit("mix"), id_column, text_column).alias("order"),
    )
    totals = docs.groupBy("source")
    totals = kept(totals.agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    rows = totals.agg(F.sum("n")).first()[0] or 0
    targets = mix_targets(totals.drop("n"), weights, budget, most)
    # A number stands for each source in joins, so that null is one like others.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    targets = kept(targets.withColumn("_s", F.row_number().over(order)).withColumnRenamed("source", "_name"))
    with_source = docs.join(targets, F.col("source").eqNullSafe(F.col("_name"))).drop("source", "_name")
    placed = _running(with_source, "_s", F.col("order"), [F.col("order"), F.col("id")], "size", "_start", rows)
    takes = _block_takes(targets)
    spans = (
        placed.where("size > 0")
        .select("_s", "_start", "size")
        .withColumn("first", F.expr(f"_start div {BLOCK_WORDS}"))
        .withColumn("block", F.explode(F.expr(f"sequence(first, (_start + size - 1) div {BLOCK_WORDS})")))
    )
    lo = F.greatest("_start", F.col("block") * BLOCK_WORDS)
    hi = F.least(F.col("_start") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("take"))
    taken = (
        spans.join(takes, ["_s", "block"])
        .groupBy("_s", "_start", "pass")
        .agg(F.min(F.when(hi > lo, F.col("slot"))).alias("slot"), F.sum(F.greatest(hi - lo, F.lit(0))).alias("words"))
        .where("words > 0")
        .groupBy("_s", "_start")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "words"))).alias("passes"), F.sum("words").alias("taken"))
        .withColumn("_words", F.lit(True))
    )
    found = placed.withColumn("_words", F.col("size") > 0).join(taken, ["_s", "_start", "_words"], "left")
    return found.select(
        *left,
        "size",
        "source_size",
        "target",
        F.coalesce("passes", F.array().cast("array<struct<slot: long, words: long>>")).alias("passes"),
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def _running(
    df: DataFrame, group: str, key: Column, order: list[Column], value: str, name: str, rows: int
) -> DataFrame:
    """``df`` with the sum of ``value`` over the group's rows before each row.

    ``key`` is a 64-bit number, spread evenly, by which the rows stand in order.
    Its ranges are summed first, so a group of any size is dealt over many tasks.
    """
    bits = max(0, (rows // _RUN_ROWS).bit_length())
    df = df.withColumn("_range", F.shiftright(key, 64 - bits).cast("int") if bits else F.lit(0))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    sums = sums.select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(sums, [group, "_range"])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_base", "_range")
    )


def _block_takes(targets: DataFrame) -> DataFrame:
    """``_s, block, pass, slot, take``: the words that each slot takes of its block."""
    size, words = F.col("source_size"), F.round("target").cast("long")
    blocks = F.expr(f"(source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}")
    plan = targets.where("source_size > 0").select("_s", "source_size", words.alias("words"), blocks.alias("blocks"))
    plan = plan.withColumn(
        "slots",
        F.expr(f"(words div source_size) * blocks + (words % source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}"),
    )
    total = plan.agg(F.sum("slots")).first()[0] or 0
    # Twice as many points as slots or more: each source finds all that it needs.
    bits = max(_CELLS, (2 * total).bit_length())
    upto = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.floor(F.sum("slots").over(upto) * F.lit(float(1 << bits)) / max(total, 1)).cast("long")
    shares = plan.withColumn("end", end)
    begin = F.coalesce(F.lag("end").over(Window.orderBy("_s")), F.lit(0))
    shares = shares.withColumn("begin", begin).where("end > begin")
    cell = bits - _CELLS
    shares = shares.withColumn("cell", F.explode(F.sequence(F.shiftright("begin", cell), F.shiftright(F.col("end") - 1, cell))))
    points = shares.select(
        "_s", "source_size", "words", "blocks", "slots",
        F.explode(F.sequence(F.greatest("begin", F.shiftleft("cell", cell)), F.least("end", F.shiftleft(F.col("cell") + 1, cell)) - 1)).alias("point"),
    )
    # Point p of 2^bits comes at the slot whose number has p's bits reversed.
    slot = F.conv(F.rpad(F.reverse(F.bin("point")), bits, "0"), 2, 10).cast("long")
    points = points.withColumn("slot", slot)
    key = F.shiftleft("slot", 63 - bits)  # not negative, so ranges stand in slot order
    ranked = _running(
        points.withColumn("one", F.lit(1)), "_s", key, [F.col("slot")], "one", "rank", 4 * total
    ).where("rank < slots")
    ranked = ranked.withColumns({"block": F.expr("rank % blocks"), "pass": F.expr("rank div blocks")})
    start = F.col("block") * BLOCK_WORDS
    take = F.least(F.lit(BLOCK_WORDS), size - start, F.col("words") - F.col("pass") * size - start)
    return ranked.select("_s", "block", "pass", "slot", take.alias("take"))


def mixed_documents(docs: DataFrame, slot_column: str | None = None, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    ``slot_column`` names a column to add, by which the mix can be sorted: any
    stretch of it then has about the same mixture of sources.

    A document comes once for each pass that takes at least half of its words.
    Documents stay whole, so a source can miss its target by half a document.
    """
    row = F.struct("*").alias("row")
    names = {x: options.get(x, x.removesuffix("_column")) for x in ("text_column", "source_column")}
    names["id_column"] = options.get("id_column", "doc_id")
    given = docs.select(row, *[F.col(name).alias(kind) for kind, name in names.items()])
    found = mixed(given, **options | {kind: kind for kind in names})
    copies = F.filter("passes", lambda taken: 2 * taken["words"] >= F.col("size"))
    slot = [F.col("copy.slot").alias(slot_column)] if slot_column else []
    return found.select("row", F.explode(copies).alias("copy")).select("row.*", *slot)
