"""Mixing sources to target weights by Pfair scheduling.

The documents of each source are dealt into blocks. A source of weight ``w``
releases its ``i``-th block at slot ``i / w`` and must place it before slot
``(i + 1) / w``; of the released blocks, the one with the earliest deadline goes
next. As the weights add up to one, every block meets its window, so after any
number of blocks each source is less than one block off its target.

The schedule is worked out in stretches of ``STRETCH`` slots, all at the same time.
What earlier slots have placed follows from the windows alone. Each source has at
most one block whose window reaches over the start of a stretch. Some of these are
still waiting there: those with the latest deadlines, as far as the rest was released
early enough to fill every slot before.

Weights are rounded to billionths (parts of ``WHOLE``), which after a billion blocks can make
a block's difference. They are at least ``LEAST_WEIGHT`` before they are brought to a sum
of one, so that every source is placed in bounded time. When a source runs out, its slots stay empty
and the others keep their proportions. No document is dropped or repeated.

Everything runs as DataFrame expressions. Places within a source come from counts of
hash buckets, so a source with most of the rows is spread over many tasks.

Documents without a source form a source of their own. Rows with the same id
are kept; equal rows take neighbouring places. An empty table gives an empty
result. Other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHOLE = 1_000_000_000
LEAST_WEIGHT = 0.001
STRETCH = 512
BLOCK_ROWS = 16
BUCKETS = 4096
NO_SOURCE = "\x00"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def wholes(value: Column) -> Column:
    """How many times ``WHOLE`` fits into an integer, rounded down."""
    return F.call_function("div", value - F.pmod(value, F.lit(WHOLE)), F.lit(WHOLE))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def target_weights(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """One row with ``names``, ``rows`` and ``weights`` of all sources; the weights add up to ``WHOLE``.

    Without ``weights``, a source weighs the square root of its rows, which
    lifts small sources without letting them rule. A source missing from
    ``weights`` gets the least weight.
    """
    sizes = docs.groupBy("_source").agg(F.count(F.lit(1)).alias("_n"))
    weight = F.sqrt("_n")
    if weights is not None:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(F.get(F.array(table[F.col("_source")]), F.lit(0)), F.lit(0.0)) if weights else F.lit(0.0)
    everything = Window.partitionBy(F.lit(0))
    given = sizes.withColumn("_w", weight.cast("double"))
    share = F.coalesce(F.try_divide("_w", F.sum("_w").over(everything)), F.lit(0.0))
    raised = given.withColumn("_w", F.greatest(share, F.lit(LEAST_WEIGHT)))
    whole = raised.withColumn("_w", F.round(F.col("_w") / F.sum("_w").over(everything) * WHOLE).cast("long"))
    # What rounding left over goes to the heaviest source.
    rank = F.row_number().over(everything.orderBy(F.desc("_w"), "_source"))
    rest = F.when(rank == 1, WHOLE - F.sum("_w").over(everything)).otherwise(0)
    return (whole.withColumn("_w", F.col("_w") + rest)
            .agg(F.sort_array(F.collect_list(F.struct("_source", "_n", "_w"))).alias("s")).filter(F.size("s") > 0)
            .select(F.col("s._source").alias("names"), F.col("s._n").alias("rows"), F.col("s._w").alias("weights")))


def waiting_blocks(weights: Column, parts: Column) -> Column:
    """Places of the sources whose begun block waits at the start of a stretch.

    ``parts`` holds how much of its next block each source is due there, of ``WHOLE``.
    """
    begun = F.filter(F.transform(parts, lambda part, i: F.struct(
        F.ceil((WHOLE - part) / F.get(weights, i)).alias("deadline"), i.alias("place"),
        F.ceil(part / F.get(weights, i)).cast("int").alias("age"), part.alias("part"))), lambda b: b["part"] > 0)

    # How many of the blocks released more than ``back`` slots ago aren't needed to fill the slots up to then.
    def spare(back: Column, ahead: Column) -> Column:
        released = F.transform(parts, lambda part, i: -wholes(back * F.get(weights, i) - part))
        return total(released) - ahead + back

    oldest = F.coalesce(F.array_max(F.transform(begun, lambda b: b["age"])), F.lit(1))
    spares = bind(wholes(total(parts)), lambda ahead: F.transform(
        F.sequence(F.lit(0), oldest - 1), lambda back: spare(back.cast("long"), ahead)))

    def leave(state: Column, block: Column) -> Column:
        free = F.forall(F.slice(state["spares"], F.lit(1), block["age"]), lambda n: n > 0)
        left = F.struct(F.transform(state["spares"], lambda n, back: n - (back < block["age"]).cast("long")).alias("spares"),
                        F.concat(state["places"], F.array(block["place"])).alias("places"))
        return F.when(free, left).otherwise(state)

    start = F.struct(spares.alias("spares"), F.array().cast("array<int>").alias("places"))
    return F.aggregate(F.sort_array(begun, asc=False), start, leave, lambda state: state["places"])


def earliest_deadlines(weights: Column, dues: Column) -> Column:
    """Source and what it was due (``place``, ``due``) for each slot of a stretch.

    ``dues`` holds how much each source is behind its target at the start, of ``WHOLE`` a block.
    """
    def step(state: Column, slot: Column) -> Column:
        blocks = F.transform(state["dues"], lambda due, i: F.struct(
            F.ceil((WHOLE - due) / F.get(weights, i)).alias("deadline"), i.alias("place"), due.alias("due")))
        released = F.filter(blocks, lambda b: b["due"] + F.get(weights, b["place"]) > 0)
        return bind(F.array_min(released), lambda b: F.struct(
            F.transform(state["dues"], lambda due, i: due + F.get(weights, i) - F.when(i == b["place"], WHOLE).otherwise(0)).alias("dues"),
            F.concat(state["slots"], F.array(F.struct(b["place"].alias("place"), b["due"].alias("due")))).alias("slots")))

    start = F.struct(dues.alias("dues"), F.array().cast("array<struct<place:int,due:bigint>>").alias("slots"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STRETCH)), start, step, lambda state: state["slots"])


def schedule(sources: DataFrame, block_rows: int) -> DataFrame:
    """The slot of every block: ``_source, _block, _slot``."""
    last = F.array_max(F.transform("rows", lambda n, i: F.ceil(F.ceil(n / block_rows) * WHOLE / F.get("weights", i))))
    stretches = (sources.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(STRETCH).cast("long"))))
                 .repartition("first"))
    parts = F.transform("weights", lambda w: F.pmod(F.col("first") * w, F.lit(WHOLE)))
    weights = F.col("weights")

    def slots_from(parts: Column) -> Column:
        return bind(waiting_blocks(weights, parts), lambda waiting: earliest_deadlines(weights, F.transform(
            parts, lambda part, i: part - F.when((part > 0) & ~F.array_contains(waiting, i), WHOLE).otherwise(0))))

    slots = stretches.select("names", "rows", "weights", "first", F.posexplode(bind(parts, slots_from)).alias("at", "x"))
    at = F.col("first") + F.col("at")
    return (slots.select(F.get("names", F.col("x.place")).alias("_source"), F.get("rows", F.col("x.place")).alias("_n"), at.alias("_slot"),
                         wholes(at * F.get("weights", F.col("x.place")) - F.col("x.due")).alias("_block"))
            .filter(F.col("_block") * block_rows < F.col("_n")).drop("_n"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with ``mix_block`` (the slot of its block) and ``mix_position``, the order of the mixture.

    Positions are unique and rise through the mixture; slots of sources that ran
    out leave gaps.
    """
    keyed = docs.withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit(NO_SOURCE)))
    slots = schedule(target_weights(keyed, weights), block_rows)

    hashed = keyed.withColumn("_h", F.xxhash64("doc_id")).withColumn("_bucket", F.pmod("_h", F.lit(BUCKETS)))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (hashed.groupBy("_source", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("_source", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_source", "_bucket").orderBy("_h", "doc_id")
    placed = (hashed.withColumn("_row", F.row_number().over(within) - 1)
              .join(starts, ["_source", "_bucket"])
              .withColumn("_at", F.col("_start") + F.col("_row"))
              .withColumn("_block", F.floor(F.col("_at") / block_rows)).join(slots, ["_source", "_block"]))
    return placed.select(
        *[placed[c] for c in docs.columns], F.col("_slot").alias("mix_block"),
        (F.col("_slot") * block_rows + F.col("_at") % block_rows).cast("long").alias("mix_position"))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The same rows, sorted into the order of the mixture, with their ``mix_position``."""
    return mix(docs, weights).orderBy("mix_position").drop("mix_block")
