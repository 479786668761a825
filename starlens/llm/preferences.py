"""Format preference pairs for training.

The chosen and the rejected conversation of a pair share their first turns.
These are rendered once as the prompt; what follows becomes two completions, with
the spans that count in the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = ("<|", "|>\n"), "<|end|>\n"  # around a turn's role, and after its text
BLOCK = 256  # turns that are rendered together
SIDES = ("chosen", "rejected")


def preference_records(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per pair: pair_id, prompt, chosen, rejected, chosen_loss and
    rejected_loss.

    ``turns`` has the columns pair_id, side (chosen or rejected), turn, role and
    text.  The prompt ends before the first turn in which the sides differ or
    which only one of them has; for equal sides it is the whole conversation and
    both completions are empty.  The loss spans are (start, end) in characters of
    a completion: texts of the role ``trained`` with their end marks.

    All turns of a pair are moved once, to where its record is made.  Missing roles and
    texts count as empty.  Rows without pair_id, turn or a known side belong to no
    pair and are left out.  If a side repeats a turn, the first in the order of
    role and text stands.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (turns.where("pair_id is not null and turn is not null").repartition("pair_id").groupBy("pair_id", "turn")
             .agg(*(F.min(F.when(F.col("side") == s, said)).alias(s) for s in SIDES))
             .where("chosen is not null or rejected is not null"))
    fork = F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).over(Window.partitionBy("pair_id"))
    rows = turns.withColumn("fork", fork).groupBy("pair_id", F.floor(F.col("turn") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("turn", (F.col("fork").isNull() | (F.col("turn") < F.col("fork"))).alias("shared"), "chosen", "rejected"))).alias("_turns"))
    shared = lambda x: x["shared"]
    apart = lambda side: F.filter("_turns", lambda x: ~x["shared"] & x[side].isNotNull())
    blocks = rows.select(
        "pair_id", "block", _render(F.filter("_turns", shared), "chosen").alias("prompt"),
        *(_render(apart(s), s).alias(s) for s in SIDES), *(_loss(apart(s), s, trained).alias(f"{s}_loss") for s in SIDES))
    # The spans of a block begin where the blocks before it end.
    before = Window.partitionBy("pair_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = {f"_{s}": F.coalesce(F.sum(F.length(s)).over(before), F.lit(0)).cast("int") for s in SIDES}
    moved = {f"{s}_loss": _moved(F.col(f"{s}_loss"), F.col(f"_{s}")) for s in SIDES}
    parts = blocks.withColumns(ends).withColumns(moved).groupBy("pair_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "prompt", *SIDES, *moved))).alias("_b"))
    return parts.select("pair_id", *(F.array_join(F.col(f"_b.{c}"), "").alias(c) for c in ("prompt", *SIDES)),
                        *(F.flatten(F.col(f"_b.{c}")).alias(c) for c in moved))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN[0]), turn["role"], F.lit(OPEN[1]))


def _render(turns: Column, side: str) -> Column:
    return F.array_join(F.transform(turns, lambda x: F.concat(_head(x[side]), x[side]["text"], F.lit(CLOSE))), "")


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda x: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end")))


def _loss(turns: Column, side: str, trained: str) -> Column:
    """The spans of the trained role's texts in the rendered turns."""
    kind = "array<struct<start:int,end:int>>"

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(_head(x[side]))
        end = start + F.length(x[side]["text"]) + len(CLOSE)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x[side]["role"] == trained, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), add, lambda s: s["spans"])
