"""Repairing the structure of conversations: faulty rows go, roles alternate again, at the least cost.

Each row is kept, given another role or deleted, and missing turns are inserted, so that
roles read ``system? (user assistant)+``. Blank rows and repeats must go. The edits'
initials (``K``, ``R``, ``D``, ``I``) are the audit; of equally cheap ones the alphabetically least counts.

All rows stand in one order and are cut into blocks of ``BLOCK``, so neither a
long conversation nor many short ones make a large task. In a block:

1. A cost table gives every node (a row, and the role before it) its cheapest way to the end
   of the conversation. Costs of 1, 2, 4, ... rows are added up in turn.
2. Only arcs on such ways stay. Nodes are ranked by their least audit of 1, 2, 4, ... letters: the
   rank for twice the length follows from a node's own and that of the node it points to,
   and pointers double with it.
3. The doubled pointers lead from the first row along the least audit.

A conversation that goes on in another block is summed up there by the costs and ranks
between all roles at its ends; from these the roles at the cuts follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from airwaves.operators.ids import assign_ids
from airwaves.session import ship_package, store

#: Rows in a block.
BLOCK = 1 << 14
SPACE = " \t\n\x0b\x0c\r"
#: What edits cost; an undeleted truncated row costs ``TRUNCATED`` more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3

# States: nothing yet, after system, after user, after assistant. The role due next is user, but after user assistant.
_DUE = np.array([2, 2, 3, 2])
_NAMES = np.array(["", "", "user", "assistant"], object)
# Letters in alphabetical order; the first closes a conversation.
_CLOSE, _D, _I, _K, _R = range(5)
_LETTERS = np.array(["", "D", "I", "K", "R"], object)
_FAR = 1 << 40


def _row_arcs() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of every letter, by kind of row (see ``_kind``) and state."""
    cost, to = np.full((20, 4, 5), _FAR), np.zeros((20, 4, 5), np.int64)
    keeps = {0: {0: 1}, 1: {0: 2, 1: 2, 3: 2}, 2: {2: 3}, 3: {}}
    for kind in range(16):
        role, faulty, short = kind >> 2, kind >> 1 & 1, kind & 1
        for s in range(4):
            cost[kind, s, _D], to[kind, s, _D] = COSTS["D"], s
            if not faulty:
                cost[kind, s, _R], to[kind, s, _R] = COSTS["R"] + TRUNCATED * short, _DUE[s]
                if s in keeps[role]:
                    cost[kind, s, _K], to[kind, s, _K] = COSTS["K"] + TRUNCATED * short, keeps[role][s]
    cost[16:, [0, 3], _CLOSE] = 0
    return cost, to


_COST, _TO = _row_arcs()


def _row_costs() -> np.ndarray:
    """The least cost from state to state over one row of each kind, with up to two rows inserted before it."""
    costs = np.full((20, 4, 4), _FAR)
    for s in range(4):
        at = s
        for inserted in range(3):
            for letter in (_CLOSE, _D, _K, _R):
                reached = (np.arange(20), s, _TO[:, at, letter])
                costs[reached] = np.minimum(costs[reached], inserted * COSTS["I"] + _COST[:, at, letter])
            at = _DUE[at]
    return costs


_OVER = _row_costs()


class LeastPaths:
    """The cheapest, then alphabetically least, edits from every row and state of a run of rows.

    ``kinds`` are the rows' kinds, ``left`` counts the rows up to the end of each one's
    conversation (or of the block), and ``exits`` (rows by targets) holds the states to end in.
    """

    def __init__(self, kinds: np.ndarray, left: np.ndarray, exits: np.ndarray):
        n, targets = exits.shape
        costs, span = _OVER[kinds], 1
        while span < left.max():
            on = np.flatnonzero(left > span)
            costs[on] = (costs[on][:, :, :, None] + costs[on + span][:, None]).min(axis=2)
            span *= 2
        self.costs = np.take_along_axis(costs, exits[:, None, :], axis=2)
        after = np.concatenate([self.costs[1:], self.costs[:1]])
        ends = left == 1
        after[ends] = np.where(np.arange(4)[None, :, None] == exits[ends][:, None, :], 0, _FAR)
        ways = _COST[kinds][:, :, None, :] + np.take_along_axis(after, _TO[kinds].reshape(n, 20, 1), axis=1).reshape(n, 4, 5, targets).swapaxes(2, 3)
        ways[..., _I] = COSTS["I"] + self.costs[:, _DUE]
        self.letters = (ways == self.costs[..., None]).argmax(axis=-1)

        state = np.take_along_axis(np.broadcast_to(_TO[kinds][:, :, None, :], ways.shape), self.letters[..., None], axis=-1)[..., 0]
        inserted = self.letters == _I
        state = np.where(inserted, _DUE[None, :, None], state)
        row = np.arange(n)[:, None, None] + ~inserted
        pointer = ((row * 4 + state) * targets + np.arange(targets)).ravel()
        pointer = np.concatenate([pointer, np.arange(n * 4 * targets, (n + 1) * 4 * targets)])
        ranks = np.concatenate([self.letters.reshape(n, -1), np.zeros((1, 4 * targets), np.int64)])
        self.pointers, length = [pointer], 1
        while length < 3 * left.max():
            # Nodes of one row with equal audits so far point to the same row, so ranks within rows are enough.
            pairs = ranks * 32 + ranks.ravel()[pointer].reshape(ranks.shape)
            ranks = (pairs[:, :, None] > pairs[:, None, :]).sum(axis=-1)
            pointer = pointer[pointer]
            self.pointers.append(pointer)
            length *= 2
        self.ranks = ranks[:-1].reshape(n, 4, targets)

    def entered(self, starts: np.ndarray) -> np.ndarray:
        """Which nodes (rows by states, of the only target) lie on the ways from the nodes ``starts``."""
        on = np.zeros(len(self.pointers[0]), bool)
        on[starts] = True
        for pointer in reversed(self.pointers):
            on[pointer[on]] = True
        return on[:-4].reshape(-1, 4)


def _left(kinds: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(np.append(kinds[:-1] >= 16, True))
    return ends[np.searchsorted(ends, np.arange(len(kinds)))] - np.arange(len(kinds)) + 1


def _sum_up(block: pd.DataFrame) -> pd.DataFrame:
    """The conversations that may go on beyond the block: least costs and ranks from each state to each."""
    block = block.sort_values("at")
    kinds = block["kind"].to_numpy()
    closed = np.flatnonzero(kinds >= 16)
    cuts = {(0, closed[0] + 1), (closed[-1] + 1, len(kinds))} if len(closed) else {(0, len(kinds))}
    rows = []
    for start, end in sorted(cuts):
        if start < end:
            part = LeastPaths(kinds[start:end], np.arange(end - start, 0, -1), np.tile(np.arange(4), (end - start, 1)))
            first = block.iloc[start]
            rows.append((first["conv_id"], first["block"], first["at"], part.costs[0].ravel().tolist(), part.ranks[0].ravel().tolist()))
    return pd.DataFrame(rows, columns=["conv_id", "block", "at", "costs", "ranks"])


def _join_up(parts: pd.DataFrame) -> pd.DataFrame:
    """The states in which the parts of one conversation begin and end."""
    parts = parts.sort_values("at")
    costs, ranks = (np.array(parts[c].tolist()).reshape(-1, 4, 4) for c in ("costs", "ranks"))
    togo, exits = np.array([0, _FAR, _FAR, _FAR]), []
    for cost, rank in zip(costs[::-1], ranks[::-1]):
        total = cost + togo
        togo = total.min(axis=1)
        exits.append(np.where(total == togo[:, None], rank, 99).argmin(axis=1))
    state, ends = 0, []
    for exit in reversed(exits):
        ends.append((state, int(exit[state])))
        state = ends[-1][1]
    return pd.DataFrame({"block": parts["block"].to_numpy(), "at": parts["at"].to_numpy(), "entry": [e[0] for e in ends], "exit": [e[1] for e in ends]})


def _edit(block: pd.DataFrame) -> pd.DataFrame:
    """The edits of all rows of a block."""
    block = block.sort_values("at")
    kinds, n = block["kind"].to_numpy(), len(block)
    left = _left(kinds)
    exits = np.where(np.arange(n) + left == n, block["exit"].iloc[0], 0)
    paths = LeastPaths(kinds, left, exits[:, None])
    starts = np.flatnonzero(kinds[:-1] >= 16) + 1
    on = paths.entered(np.concatenate([[block["entry"].iloc[0]], starts * 4]))
    letters, rows = paths.letters[:, :, 0], np.arange(n)
    inserting = letters == _I
    waits = inserting * (1 + inserting[:, _DUE])
    first = np.where(on, waits + 1, 0).argmax(axis=1)
    inserts = waits[rows, first]
    second = _DUE[first]
    state = np.choose(inserts, [first, second, _DUE[second]])
    letter = letters[rows, state]
    return pd.DataFrame(
        {
            "at": block["at"].to_numpy(),
            "inserts": inserts,
            "inserted": np.where(inserts > 0, _NAMES[second], None),
            "edit": _LETTERS[letter],
            "new_role": np.where(letter == _R, _NAMES[_DUE[state]], None),
        }
    )


def repair(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest edits of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    Rows are taken by turn (nulls first), then role and text. A null role or text counts as one space.
    Returns these columns with ``at`` (their place in the order of all rows), ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or null), ``edit`` (K, R, D), the ``new_role`` of R, and how many rows to insert before this one
    (``inserts``: 0 to 2) with the role of the first (``inserted``). Each conversation ends with
    a row whose ``edit`` is empty, so that rows can be inserted at its end. ``conversations`` (``conv_id``) names those that
    may have lost all rows. Other columns are ignored; an empty table gives none.
    """
    ship_package(rows.sparkSession)
    texts = rows.select("conv_id", F.lit(False).alias("closes"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    known = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(conversations.select("conv_id"))
    closing = known.distinct().select("conv_id", F.lit(True).alias("closes"), *[F.lit(None).cast(texts.schema[c].dataType).alias(c) for c in ("turn", "role", "text")])
    lines = assign_ids(texts.unionByName(closing), ["conv_id", "closes", "turn", "role", "text"], start=-1, id_col="at")

    said = F.rtrim("text", F.lit(SPACE))
    firsts = lines.groupBy("conv_id", "role", F.sha2("text", 256).alias("text")).agg(F.min("at").alias("at"))
    narrow = lines.select(
        "conv_id",
        "at",
        "closes",
        F.substring("role", 1, 1).alias("role"),
        (said == "").alias("blank"),
        (~F.substring(said, -1, 1).isin(*".!?")).alias("short"),
    ).join(firsts.select("at", F.lit(True).alias("new")), "at", "left")
    fault = F.when(F.col("closes"), None).when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("short"), "truncated")
    role = F.when(F.col("role") == "s", 0).when(F.col("role") == "u", 1).when(F.col("role") == "a", 2).otherwise(3)
    faulty = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).cast("int")
    short = F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int")
    kinds = store(
        narrow.withColumn("fault", fault).select(
            "conv_id",
            "at",
            "fault",
            F.floor(F.col("at") / BLOCK).alias("block"),
            F.when(F.col("closes"), 16).otherwise(role * 4 + faulty * 2 + short).alias("kind"),
        ),
        "repair-rows",
    )

    part = StructType([rows.schema["conv_id"], *StructType.fromDDL("block long, at long, costs array<long>, ranks array<long>")])
    parts = kinds.drop("fault").groupBy("block").applyInPandas(_sum_up, part)
    states = parts.groupBy("conv_id").applyInPandas(_join_up, "block long, at long, entry int, exit int")
    cuts = states.groupBy("block").agg(F.min_by("entry", "at").alias("entry"), F.max_by("exit", "at").alias("exit"))
    edits = (
        kinds.select("block", "at", "kind")
        .join(cuts, "block")
        .groupBy("block")
        .applyInPandas(_edit, "at long, inserts int, inserted string, edit string, new_role string")
    )
    return lines.drop("closes").join(kinds.select("at", "fault"), "at").join(edits, "at")


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """Adds up one conversation row by row, so that its texts need not be held together."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.first, self.last, self.before = conv_id, 0, None, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.audit, self.digest, self.lines = 0, 0, [], hashlib.sha256(), 0

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{'\n' if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def add(self, turn, role, text, fault, inserts, inserted, edit, new_role) -> None:
        for k in range(inserts):
            self.audit.append("I")
            self.write(inserted if k == 0 else "assistant" if inserted == "user" else "user", "")
        self.cost += inserts * COSTS["I"]
        if not edit:
            return
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != "D":
            self.cost += TRUNCATED * (fault == "truncated")
            self.write(new_role or role, text)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise(repaired: DataFrame) -> DataFrame:
    """Per conversation what was wrong, and what ``repair`` made of it.

    ``gaps`` counts the turn numbers missing between the first and last, ``illegal`` the neighbours whose roles
    cannot follow each other; then come the numbers of faults, the ``cost`` and ``audit`` of the edits, and the digest of the
    repaired conversation, a line ``role:text`` per turn. The rows of a conversation pass one by one.
    """
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL(SUMMARY)])
    columns = ["conv_id", "turn", "role", "text", "fault", "inserts", "inserted", "edit", "new_role"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one = None
        for batch in batches:
            done = []
            for conv_id, *row in zip(*[c.to_pylist() for c in batch.columns]):
                open_one = open_one or _Summary(conv_id)
                open_one.add(*row)
                if not row[6]:
                    done.append(open_one.row())
                    open_one = None
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], schema.names)

    types = [pa.int64() if f.dataType.simpleString() == "bigint" else pa.string() for f in schema]
    return repaired.repartition("conv_id").sortWithinPartitions("at").select(columns).mapInArrow(run, schema)
