"""Pack token sequences with as little room left over as can be.

Best fit is planned on the histogram of lengths: the plan says how many pieces of a
length go to which sequences, so its size depends on the longest length and not on
the number of documents.  The pieces of each length are then numbered, and each
takes the slot of its number.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import numbered, settle, small

SLOTS = "_length bigint, _first bigint, _n bigint, _each bigint, _sequence bigint, _offset bigint"


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, longest first, each to the sequence with
    the least room that still takes it.

    A row (length, first, n, each, sequence, offset) places the pieces first,
    first + 1... of that length, n in all: ``each`` of them in a row, from
    ``offset`` on, in each of the sequences from ``sequence`` on.  When a piece
    has taken the tightest room, what is left there is tighter still, so a
    sequence gets as many pieces of a length as it can take.
    """
    slots, rooms, open_, total = [], [], {}, 0

    def leave(room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in open_:
                insort(rooms, room)
                open_[room] = []
            open_[room].append((sequence, n))

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, sequence, n = capacity, total, -(-left // (capacity // length))
                total += n
            for each in (room // length, left % (room // length)):  # full sequences, then one with the rest
                full = min(n, left // each) if each else 0
                if full:
                    slots.append((length, first, full * each, each, sequence, capacity - room))
                    leave(room - each * length, sequence, full)
                    first, left, sequence, n = first + full * each, left - full * each, sequence + full, n - full
            leave(room, sequence, n)
    return slots


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048, seed: int = 42) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: where each one goes.

    Sequences hold up to ``capacity`` tokens, without gaps from offset 0 on.  A
    piece that is longer, empty or without a length has no place: both columns are
    null.  Repeated rows take a place each.  Columns of these two names are
    replaced.  Which piece of a length takes which of its slots is random.
    """
    size = F.col(length).cast("long")
    rows = pieces.drop("sequence_id", "offset")
    fits = F.when((size >= 1) & (size <= capacity), size)
    marked = settle(rows.withColumns({"_size": fits, "_order": F.floor(F.rand(seed) * (1 << 40))}))
    counts = {r[0]: r[1] for r in marked.where("_size is not null").groupBy("_size").count().collect()}
    slots = small(settle(pieces.sparkSession.createDataFrame(best_fit(counts, capacity), SLOTS)))
    nth = F.col("number") - F.col("_first")
    placed = numbered(marked.where("_size is not null"), "_size", "_order").join(
        slots, (F.col("_size") == F.col("_length")) & (nth >= 0) & (nth < F.col("_n")))
    placed = placed.select(*rows.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                           (F.col("_offset") + nth % F.col("_each") * F.col("_size")).alias("offset"))
    none = F.lit(None).cast("long")
    return placed.union(marked.where("_size is null").select(*rows.columns, none.alias("sequence_id"), none.alias("offset")))
