"""Repair of chat conversations whose turns are missing, repeated, cut off or out of role.

A good conversation may begin with a system turn and then alternates between user and
assistant, ending with the assistant. :func:`plan_repairs` finds each conversation's cheapest
edits, and of equally cheap ones the first in the order of their letters:

====== ==== ===========================================================================
Letter Cost Edit
====== ==== ===========================================================================
D      3    delete the turn; blank and repeated turns must go
I      2    insert an empty turn of the user or the assistant
K      0    keep the turn
R      2    give the turn to the user or the assistant
====== ==== ===========================================================================

A turn that is cut off and stays costs 1 more. Plans are made from a few bytes a turn.
:func:`apply_repairs` then passes the texts by, one at a time, so a conversation may be longer
than a worker's memory holds text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SPACE = r"\x20\x09-\x0D"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
LETTERS = np.array(["", "D", "I", "K", "R"])

# What a conversation ends with so far: nothing, or a turn of the system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = np.array([True, False, False, True])
# After a further turn of the role in the column; -1 where it may not follow. The last column is any other role.
FOLLOWS = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
EXPECTED = np.array([USER, USER, ASSISTANT, USER])  # the turn that the user or the assistant may add
_FAR = 1 << 40


def cheapest(role: np.ndarray, must_go: np.ndarray, cut_off: np.ndarray,
             sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """``(cost, audit)`` of every conversation, the audit being the letters of its edits in order.

    ``role`` numbers the columns of :data:`FOLLOWS`; conversations lie one after another, and
    ``sizes`` counts their turns. A node is a place before a turn, or the end, with what the
    repaired conversation ends with there. Costs to the end are found backwards, for all
    conversations at once. An edit on a cheapest way leads from a node to one other, so
    each node points on by its first letter. Pointers are doubled, and nodes ranked by the
    first 1, 2, 4 ... letters of their audits, until all have ended. Equal ranks are
    equal audits, so each different audit is read off once, along the doubled pointers.
    """
    first = np.cumsum(sizes + 1) - sizes - 1  # a conversation of n turns has n + 1 places
    places = int(np.sum(sizes + 1))
    last = first + sizes
    turn = np.setdiff1d(np.arange(places), last)
    kind, gone, extra = np.full(places, 3), np.ones(places, bool), np.zeros(places, np.int64)
    kind[turn], gone[turn], extra[turn] = role, must_go, cut_off
    cost = np.full((places, 4), _FAR)
    cost[last[:, None], np.flatnonzero(ENDS)] = 0

    def arcs(at: np.ndarray) -> np.ndarray:
        """Cost to the end by each edit and state, for places ``at``."""
        after = cost[np.minimum(at + 1, places - 1)]
        to = FOLLOWS[:, kind[at]].T
        keep = np.where((to < 0) | gone[at, None], _FAR, np.take_along_axis(after, np.maximum(to, 0), 1) + extra[at, None])
        rerole = np.where(gone[at, None], _FAR, after[:, EXPECTED] + 2 + extra[at, None])
        return np.stack([after + 3, cost[at][:, EXPECTED] + 2, keep, rerole])

    longest_first = last[np.argsort(-sizes)]
    for back in range(int(sizes.max(initial=0)) + 1):
        at = longest_first[:np.count_nonzero(sizes >= back)] - back
        if back:
            cost[at] = arcs(at)[[DELETE - 1, KEEP - 1, REROLE - 1]].min(axis=0)
        for _ in range(3):  # at most an insertion for each state that is no end
            cost[at] = np.minimum(cost[at], cost[at][:, EXPECTED] + 2)

    ways = arcs(np.arange(places))
    ways[np.ix_([DELETE - 1, KEEP - 1, REROLE - 1], last)] = _FAR  # nothing but insertions after the last turn
    letter = (ways <= cost).argmax(axis=0) + 1
    to = np.stack([np.broadcast_to(np.arange(4), (places, 4)), np.broadcast_to(EXPECTED, (places, 4)),
                   FOLLOWS[:, kind].T, np.broadcast_to(EXPECTED, (places, 4))])
    to = np.take_along_axis(to, letter[None] - 1, 0)[0]
    onward = (np.arange(places)[:, None] + (letter != INSERT)) * 4 + to
    ended = (np.arange(4 * places).reshape(places, 4) // 4 == np.repeat(last, sizes + 1)[:, None]) & ENDS
    letter, onward = np.where(ended, 0, letter).ravel(), np.where(ended, np.arange(4 * places).reshape(-1, 4), onward).ravel()
    # Nodes that no cheapest way passes may point anywhere; they end where they are.
    astray = (cost.ravel() >= _FAR) & ~ended.ravel()
    letter[astray], onward[astray] = 0, np.flatnonzero(astray)

    pointers, rank = [onward], letter
    while True:
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointers[-1]], return_inverse=True)
        if not letter[pointers[-1]].any():
            break
        pointers.append(pointers[-1][pointers[-1]])
    _, chosen, same = np.unique(rank[4 * first], return_index=True, return_inverse=True)
    node, whose, step = 4 * first[chosen], np.arange(len(chosen)), np.zeros(len(chosen), np.int64)
    for level in range(len(pointers) - 1, -1, -1):
        further = pointers[level][node]
        more = letter[further] > 0
        node, whose = np.append(node, further[more]), np.append(whose, whose[more])
        step = np.append(step, step[more] + (1 << level))
    order = np.lexsort((step, whose))
    read = "".join(LETTERS[letter[node[order]]].tolist())
    ends = np.cumsum(np.bincount(whose, letter[node] > 0, len(chosen)).astype(np.int64)).tolist()
    audits = [read[i:j] for i, j in zip([0, *ends], ends)]
    return cost[first, NOTHING], [audits[i] for i in same.tolist()]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, regrouped so that equal values stay together."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.run_end_encode(batch.column(0)).run_ends
        cut = ends[-2].as_py() if len(ends) > 1 else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _plan(rows: pa.Table) -> list[pa.Array]:
    """The columns of :func:`plan_repairs` for whole conversations."""
    runs = pc.run_end_encode(rows.column(0).combine_chunks())
    ends = runs.run_ends.to_numpy().astype(np.int64)
    starts = np.append(0, ends[:-1])
    mine = np.repeat(np.arange(len(ends)), ends - starts)
    role, same, blank, cut_off = (rows.column(c).to_numpy() for c in ("_role", "_same", "_blank", "_cut"))
    fresh = np.zeros(len(mine), bool)
    fresh[np.unique(np.stack([mine, same]), axis=1, return_index=True)[1]] = True
    repeated = ~blank & ~fresh
    truncated = cut_off & ~blank & ~repeated
    inside = mine[1:] == mine[:-1]
    pair = role[:-1] * 4 + role[1:]
    illegal = np.append(inside & ~np.isin(pair, (1, 6, 9)), False)  # system-user, user-assistant, assistant-user

    turn = rows.column("_turn").combine_chunks()
    timed = turn.is_valid().to_numpy(zero_copy_only=False)
    turn, whose = turn.drop_null().to_numpy(), mine[timed]
    gaps = np.zeros(len(ends), np.int64)
    if len(turn):
        opens = np.flatnonzero(np.append(True, whose[1:] != whose[:-1]))
        closes = np.append(opens[1:], len(turn)) - 1
        new = np.append(True, (turn[1:] != turn[:-1]) | (whose[1:] != whose[:-1]))
        gaps[whose[opens]] = turn[closes] - turn[opens] + 1 - np.add.reduceat(new, opens)
    cost, audit = cheapest(role, blank | repeated, truncated, ends - starts)
    counted = [np.bincount(mine, v, len(ends)).astype(np.int64) for v in (blank, repeated, truncated, illegal)]
    return [runs.values, *map(pa.array, (gaps, *counted, cost)), pa.array(audit)]


def _in_order(turns: DataFrame, key: str, turn: str, role: str, text: str) -> tuple[DataFrame, list[Column]]:
    """``_key, _turn, _who, _text`` and what orders the turns of a conversation besides."""
    rows = turns.select(F.col(key).alias("_key"), F.col(turn).cast("long").alias("_turn"),
                        F.coalesce(role, F.lit(" ")).alias("_who"), F.coalesce(text, F.lit(" ")).alias("_text"))
    return rows, [F.col("_who"), F.substring("_text", 1, 40).alias("_head"), F.xxhash64("_text").alias("_hash")]


def plan_repairs(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``key, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation.

    ``gaps`` counts turn numbers missing between the first and the last. A turn counts as blank if it has
    nothing but white space, else as duplicate if its role and text came earlier, else as
    truncated if it doesn't end with a full stop, exclamation or question mark. ``illegal`` counts
    neighbours whose roles may not follow each other; roles are told by their first letter.

    Turns are ordered by number, those without one first, then by role and text. A null role or
    text is one space: neither a role nor a text. Turns without a conversation belong to one of
    their own. Other columns are not read.
    """
    rows, order = _in_order(turns, key, turn, role, text)
    first = F.substring("_who", 1, 1)
    facts = rows.select(
        "_key", "_turn", *order,
        F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3).cast("long").alias("_role"),
        F.xxhash64("_who", "_text").alias("_same"), (~F.col("_text").rlike(f"[^{SPACE}]")).alias("_blank"),
        (~F.col("_text").rlike(rf"[.!?][{SPACE}]*\z")).alias("_cut"))
    sorted_ = facts.repartition("_key").sortWithinPartitions("_key", "_turn", "_who", "_head", "_hash")
    names = [key, *COUNTS, "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _whole_groups(batches):
            yield pa.RecordBatch.from_arrays(_plan(some), names)

    return sorted_.select("_key", "_turn", "_role", "_same", "_blank", "_cut").mapInArrow(run, StructType([
        StructField(key, turns.schema[key].dataType), *(StructField(c, LongType()) for c in COUNTS),
        StructField("audit", StringType())]))


def apply_repairs(turns: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """``key, place, edit, role, text``: the edits of :func:`plan_repairs` and the turns they give.

    ``place`` counts a conversation's edits from 0. Deleted turns have a null role and text.
    A conversation's rows follow each other in order within one partition.
    """
    rows, order = _in_order(turns, key, turn, role, text)
    texts = rows.select("_key", F.lit(True).alias("_is_turn"), "_turn", *order, "_text")
    heads = plans.select(F.col(key).alias("_key"), F.lit(False), F.lit(None).cast("long"), F.lit(""), F.lit(""),
                         F.lit(0).cast("long"), F.col("audit"))
    sorted_ = heads.union(texts).toDF(*texts.columns).repartition("_key").sortWithinPartitions(
        "_key", "_is_turn", "_turn", "_who", "_head", "_hash")
    schema = StructType([StructField(key, turns.schema[key].dataType), StructField("place", LongType()),
                         *(StructField(c, StringType()) for c in ("edit", "role", "text"))])
    kinds = [pa.int64(), *[pa.string()] * 3]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, before, whose = "", 0, "", None  # the plan, how far it is followed, and the last role
        for batch in batches:
            keys, made = [], []

            def inserted() -> None:
                nonlocal at, before
                while audit[at:at + 1] == "I":
                    before = "assistant" if before[:1] == "u" else "user"
                    keys.append(whose), made.append((at, "I", before, ""))
                    at += 1

            for own, is_turn, who, body in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if not is_turn:
                    audit, at, before, whose = body, 0, "", own
                    inserted()
                    continue
                edit = audit[at]
                if edit == "D":
                    made.append((at, edit, None, None))
                else:
                    before = who if edit == "K" else "assistant" if before[:1] == "u" else "user"
                    made.append((at, edit, before, body))
                keys.append(own)
                at += 1
                inserted()
            yield pa.RecordBatch.from_arrays(
                [pa.array([k.as_py() for k in keys], batch.schema.field(0).type),
                 *(pa.array(v, t) for v, t in zip(zip(*made) if made else [[]] * 4, kinds))], names)

    return sorted_.select("_key", "_is_turn", "_who", "_text").mapInArrow(run, schema)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``key, repaired_sha256`` of each conversation that :func:`apply_repairs` gives.

    The digest is that of its turns written as ``role:text`` on a line each. Texts pass by one at
    a time; the rows must still lie in the order that function leaves them in.
    """
    names = [repaired.columns[0], "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whose, digest, filled = None, None, False
        for batch in batches:
            keys, made = [], []
            for own, place, who, body in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4))):
                if place == 0:
                    if digest is not None:
                        keys.append(whose), made.append(digest.hexdigest())
                    whose, digest, filled = own, hashlib.sha256(), False
                if who is not None:
                    digest.update(f"{chr(10) * filled}{who}:{body}".encode("utf-8", "surrogatepass"))
                    filled = True
            kind = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(made, pa.string())], names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([whose], kind), pa.array([digest.hexdigest()])], names)

    return repaired.mapInArrow(run, StructType([repaired.schema[0], StructField(names[1], StringType())]))
