"""Repair of damaged chat conversations at the least cost, by weighted interval parsing.

A sound conversation is an optional system turn, then user and assistant in turn. Rows are kept,
given the role user or assistant, or deleted, and empty turns can be inserted. A grammar in
Chomsky normal form describes the sound ones: its symbols are pairs (last role before, last role
after) of a span of rows, and each rule joins two neighbouring spans. A span's cell holds, for
each symbol, the cheapest edits and among equally cheap ones those whose initials come first in
ASCII order. Insertions are closed into the cells of single rows. As the grammar is regular, every
split of a span gives the same cell, so one split is enough: spans are joined bottom-up, each time
twice as long, in time linear in the rows.

Rows are read in the order of `turn`, nulls first; rows of one turn follow by role and text. A null
role or text counts as empty. Blank rows and repetitions of an earlier row must go, whatever they
cost. Rows without `conv_id` form one conversation. A conversation without rows is sound. No step
holds the texts of a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbrew.llm.texts import SPACES, small_batches
from starbrew.session import materialize

DELETE, INSERT, REROLE, FINISH = 2, 5, 1, 5
#: Roles that may stand before each role; "" is the start.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
PLACES = ("", "s", "u", "a")
#: For each last role before a span, the cheapest (cost, edits) for each last role after it.
Cell = dict[str, dict[str, tuple[int, str]]]

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _joined(left: Cell, right: Cell) -> Cell:
    out: Cell = {}
    for start, ways in left.items():
        best = out[start] = {}
        for middle, (cost, edits) in ways.items():
            for end, (more, further) in right[middle].items():
                way = (cost + more, edits + further)
                if end not in best or way < best[end]:
                    best[end] = way
    return out


def _inserted() -> Cell:
    """Any number of insertions at one place."""
    nothing: Cell = {p: {p: (0, "")} for p in PLACES}
    once: Cell = {p: {r: (INSERT, "I") for r in "ua" if p in BEFORE[r]} for p in PLACES}
    closed = nothing
    for _ in PLACES:
        more = _joined(closed, once)
        closed = {p: {r: min(c[p][r] for c in (nothing, closed, more) if r in c[p]) for r in {*closed[p], *more[p]}} for p in PLACES}
    return closed


_INSERTED = _inserted()


@lru_cache
def _row(sign: str) -> Cell:
    """The cell of one row; its sign is the initial of the role and that of the fault."""
    initial, fault = sign
    out: Cell = {p: {p: (DELETE, "D")} for p in PLACES}
    if fault not in "bd":
        extra = FINISH if fault == "t" else 0
        for role, places in BEFORE.items():
            for p in places:
                if role == initial:
                    out[p][role] = (extra, "K")
                elif role != "s":
                    out[p][role] = (REROLE + extra, "R")
    return _joined(out, _INSERTED)


def _bottom_up(spans: list[Cell]) -> Cell:
    while len(spans) > 1:
        pairs = [_joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0]


@lru_cache(1 << 14)
def _short(signs: str) -> Cell:
    """The cell of up to eight rows; short conversations are much alike."""
    return _bottom_up([_row(signs[i : i + 2]) for i in range(0, len(signs), 2)])


def cheapest_edits(signs: str) -> tuple[int, str]:
    """Cost and initials of the edits for the rows whose signs, of two characters each, are given.

    Edits are Keep, Rerole, Delete and Insert.
    """
    spans = [_short(signs[i : i + 16]) for i in range(0, len(signs), 16)]
    ways = _joined(_INSERTED, _bottom_up(spans) if spans else _INSERTED)[""]
    return min(ways[end] for end in ("", "a") if end in ways)


def _places() -> list[Column]:
    """What a conversation's rows are ordered by. It takes only the beginning of a text and its hash."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    places = [F.col("turn"), role, F.left(text, F.lit(32)), F.xxhash64(role, text)]
    return [c.alias(f"place{i}") for i, c in enumerate(places)]


def _ordered() -> list[Column]:
    return [F.col("place0").asc_nulls_first(), F.col("place1"), F.col("place2"), F.col("place3")]


def diagnose(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """For every conversation: its faults, the cost of its repair and the edits' initials.

    `turns` has conv_id, turn, role and text. `ids`, with a column conv_id, adds conversations that
    have no rows. A row counts for its first fault only: `blank`, `duplicate` of an earlier row, or
    `truncated`, without a closing mark at its end. `gaps` are missing turn numbers, and `illegal`
    counts neighbours whose roles may not follow each other.
    """
    ended = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES.decode()))
    unfinished = ~F.substring(ended, -1, 1).isin(".", "!", "?")
    rows = turns.select("conv_id", *_places(), (ended == "").alias("blank"), unfinished.alias("truncated"))
    along, same = Window.partitionBy("conv_id").orderBy(*_ordered()), Window.partitionBy("conv_id", "place3").orderBy(*_ordered())
    initial = F.left("place1", F.lit(1))
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(F.col("truncated"), "t").otherwise("-")
    seen = rows.withColumn("copy", F.row_number().over(same)).select(
        "conv_id", fault.alias("fault"), F.row_number().over(along).alias("at"), F.col("place0").alias("turn"), initial.alias("initial"),
        F.lag("place0").over(along).alias("turn_before"), F.lag(initial).over(along).alias("initial_before"),
    )
    sign = F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"), "fault")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    found = seen.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.concat("initial_before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", sign.alias("sign")))), lambda x: x["sign"]), "").alias("signs"),
    )
    if ids is not None:
        empty = ids.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in _COUNTS], F.lit("").alias("signs"))
        found = found.unionByName(empty).groupBy("conv_id").agg(*[F.max(c).alias(c) for c in (*_COUNTS, "signs")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [cheapest_edits(s) for s in batch.column("signs").to_pylist()]
            kept = batch.drop_columns(["signs"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([w[0] for w in ways], pa.int64()), pa.array([w[1] for w in ways], pa.string())], [*kept.schema.names, "cost", "audit"])

    kinds = ", ".join(f"{c} long" for c in (*_COUNTS, "cost"))
    return found.mapInArrow(parse, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {kinds}, audit string")


def apply(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn counted from 0, role, text and the edit of each row.

    `found` comes from `diagnose` for the same rows. A partition holds whole conversations, in order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), role.alias("role"), text.alias("text"), *_places())
    heads = found.select("conv_id", "audit")
    stream = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    # The edits of a conversation come before its rows.
    stream = stream.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ordered())

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, said, system = "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []
            for conv, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if audit is not None:
                    # Only a system turn makes the number of turns odd.
                    edits, at, said, system = audit, 0, 0, (len(audit) - audit.count("D")) % 2
                else:
                    if edits[at] != "D":
                        given = role if edits[at] == "K" else ("user", "assistant")[(said - system) % 2]
                        out.append((conv, said, given, text, edits[at]))
                        said += 1
                    at += 1
                while edits[at : at + 1] == "I":
                    out.append((conv, said, ("user", "assistant")[(said - system) % 2], "", "I"))
                    said, at = said + 1, at + 1
            columns = zip(*out) if out else [[]] * 5
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["conv_id", "turn", "role", "text", "edit"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return stream.select("conv_id", "audit", "role", "text").mapInArrow(edit, f"conv_id {kind}, turn long, role string, text string, edit string")


def repair(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What `diagnose` finds, as a written table, and the repaired rows."""
    small_batches(turns.sparkSession)
    found, _ = materialize(diagnose(turns, ids), "conversation-repair")
    return found, apply(turns, found)
