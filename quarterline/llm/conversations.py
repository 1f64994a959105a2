"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing at all.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted.  Blank turns and turns said before are
always deleted, and a turn that breaks off costs extra unless it is deleted.

The cheapest repair comes from a Viterbi search over the role of the last turn kept.
Its backpointers form a tree whose nodes count their children.  A state that loses
takes its branch with it, and as soon as all surviving states descend from one node,
the edits up to there are final and leave the search.  Of repairs that cost the
same, the one whose edit letters come first in ASCII order wins, which compares the
complete unresolved edits of two states.  That order is kept up to date turn by turn,
so that a long tie costs no more than a short one.

Each conversation streams through one task in the order of its turns.  Spark sorts
them on disk, and a task holds only the turns whose edits are still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\f\r"

# What the repaired turns so far end with.  A repair may end on NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
         (USER, "a"): ASSISTANT}
# The most that later turns can win back against a repair that ends with ASSISTANT:
# only a repair without any turn yet could still keep a system turn.
WINS_BACK = {NOTHING: COST[DELETE], SYSTEM: 0}

EDITS = T.StructType([T.StructField("turn", T.LongType()), T.StructField("fault", T.StringType()),
                      T.StructField("old_role", T.StringType()), T.StructField("edit", T.StringType()),
                      T.StructField("cost", T.LongType()), T.StructField("role", T.StringType()),
                      T.StructField("text", T.StringType())])


def _with_inserts(state: int) -> Iterator[tuple[int, str]]:
    """States that up to two inserted turns lead to, and the inserted roles."""
    roles = ""
    yield state, roles
    for _ in range(2):
        role = "a" if state == USER else "u"
        state, roles = AFTER[state, role], roles + role
        yield state, roles


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str, str]]:
    """The best way from each state to each other one by a turn and inserts after
    it: (state before, state after, cost, edits, roles)."""
    best = {}
    for before in STATES:
        options = [(before, DELETE, "-")]
        if fault not in ("blank", "duplicate"):
            options += [(after, KEEP if role == initial else REROLE, role)
                        for (state, role), after in AFTER.items()
                        if state == before and (role == initial or role != "s")]
        for reached, edit, role in options:
            extra = TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
            for after, inserted in _with_inserts(reached):
                way = (COST[edit] + extra + COST[INSERT] * len(inserted), edit + INSERT * len(inserted),
                       role + inserted)
                best[before, after] = min(way, best.get((before, after), way))
    return [(*states, *way) for states, way in best.items()]


FAULTS = ("blank", "duplicate", "truncated")
MOVES = {(initial, fault): _moves(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, *FAULTS)}
AT_FIRST = [(NOTHING, after, COST[INSERT] * len(roles), INSERT * len(roles), roles)
            for after, roles in _with_inserts(NOTHING)]


def _apart(a: str, b: str) -> tuple[str, str]:
    """Two edit strings without their common start; where both go on, their first
    letters tell them apart for good."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return (a[:1], b[:1]) if a and b else (a, b)


class Step:
    """The edits of one turn, a node in the tree of backpointers."""

    __slots__ = ("parent", "children", "turn", "edits", "roles")

    def __init__(self, parent: Step | None, turn: tuple | None, edits: str, roles: str):
        self.parent, self.turn, self.edits, self.roles = parent, turn, edits, roles
        self.children: set[Step] = set()
        if parent is not None:
            parent.children.add(self)


class Search:
    """The cheapest repair of one conversation, read turn by turn."""

    def __init__(self):
        self._root = Step(None, None, "", "")
        self._alive = {NOTHING: (0, self._root)}
        # How the open edits of each two surviving states differ, as from ``_apart``.
        self._order = {(NOTHING, NOTHING): ("", "")}
        self._advance(AT_FIRST, None)

    def _before(self, state: int, edits: str, other: int, other_edits: str) -> bool:
        a, b = self._order[state, other]
        return a + edits < b + other_edits

    def _advance(self, moves: list, turn: tuple | None) -> None:
        best = {}
        for before, after, cost, edits, roles in moves:
            if before in self._alive:
                cost += self._alive[before][0]
                found = best.get(after)
                if found is None or cost < found[0] or (
                        cost == found[0] and self._before(before, edits, found[1], found[2])):
                    best[after] = (cost, before, edits, roles)
        if ASSISTANT in best:
            for state, wins_back in WINS_BACK.items():
                if state in best and best[state][0] > best[ASSISTANT][0] + wins_back:
                    del best[state]
        order = {}
        for a, (_, from_a, edits_a, _) in best.items():
            for b, (_, from_b, edits_b, _) in best.items():
                rest_a, rest_b = self._order[from_a, from_b]
                order[a, b] = _apart(rest_a + edits_a, rest_b + edits_b)
        earlier = [step for _, step in self._alive.values()]
        self._alive = {state: (cost, Step(self._alive[before][1], turn, edits, roles))
                       for state, (cost, before, edits, roles) in best.items()}
        self._order = order
        for step in earlier:  # branches without a surviving state
            while not step.children and step.parent is not None:
                step.parent.children.discard(step)
                step = step.parent

    def read(self, initial: str, fault: str | None, turn: tuple) -> Iterator[Step]:
        """Take in the next turn and give the steps that are final now."""
        self._advance(MOVES[initial if initial in ROLES else "", fault], turn)
        while len(self._root.children) == 1:
            self._root = self._root.children.pop()
            self._root.parent = None
            yield self._root

    def finish(self) -> Iterator[Step]:
        """The remaining steps of the cheapest repair."""
        ends = [(self._alive[s][0], s) for s in (NOTHING, ASSISTANT) if s in self._alive]
        best = min(ends)
        for cost, state in ends:
            if cost == best[0] and self._before(state, "", best[1], ""):
                best = (cost, state)
        steps, step = [], self._alive[best[1]][1]
        while step is not self._root:
            steps.append(step)
            step = step.parent
        yield from reversed(steps)


def _edit_rows(step: Step) -> Iterator[tuple]:
    for edit, role in zip(step.edits, step.roles):
        if edit == INSERT:
            yield None, None, None, edit, COST[edit], ROLES[role], ""
            continue
        turn, old_role, text, fault = step.turn
        cost = COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        yield turn, fault, old_role, edit, cost, ROLES[role] if edit == REROLE else old_role, text


def in_order(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Conversations one after another, each by turn, with every turn's first fault."""
    ended = F.rtrim(F.col("text"), F.lit(SPACES))
    said = Window.partitionBy("conv", "role", "text").orderBy("turn")
    fault = F.when(ended == "", "blank").when(F.col("nth") > 1, "duplicate") \
        .when(~F.substring(ended, -1, 1).isin(".", "!", "?"), "truncated")
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text")) \
        .repartition("conv").withColumn("nth", F.row_number().over(said)) \
        .select("conv", "turn", "role", "text", fault.alias("fault")) \
        .sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit, each conversation's in order: its id, the ``turn`` edited
    (null where one was inserted), its ``fault`` and ``old_role``, the ``edit``
    (K keep, R other role, D delete, I insert) with its ``cost``, and the ``role``
    and ``text`` it leaves or deletes.

    ``fault`` is the first that applies: ``blank`` (nothing but ASCII white space),
    ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (no ``.``,
    ``!`` or ``?`` at its end).  Roles count by their first letter.  A null text is
    blank and a null role is none of the three; rows with a null turn come first, rows
    of the same turn by role and text.  Rows without an id form one conversation.  An
    empty table gives no rows, and other columns are ignored.
    """
    schema = T.StructType([T.StructField(conv_col, turns.schema[conv_col].dataType), *EDITS])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        search, current, types = None, None, []
        for batch in batches:
            types = [batch.schema.field(0).type, *(pa.int64() if f.dataType == T.LongType() else pa.string()
                                                   for f in EDITS)]
            rows = []
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if search is None or conv != current:
                    if search is not None:
                        rows += [(current, *row) for step in search.finish() for row in _edit_rows(step)]
                    search, current = Search(), conv
                rows += [(conv, *row) for step in search.read(turn[1][:1], turn[3], tuple(turn))
                         for row in _edit_rows(step)]
            yield batch_of(rows)
        if search is not None:
            yield batch_of([(current, *row) for step in search.finish() for row in _edit_rows(step)])

    return in_order(turns, conv_col, turn_col, role_col, text_col).mapInArrow(repair, schema)


class Summary:
    """What one conversation's edits add up to."""

    def __init__(self):
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = self.distinct = 0
        self.first = self.last = self.role = None
        self.audit: list[str] = []
        self.digest = None

    def add(self, turn, fault, old_role, edit, cost, role, text) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if self.role is not None:
                self.illegal += self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
        if edit != DELETE:
            if self.digest is None:
                self.digest = hashlib.sha256()
            else:
                self.digest.update(b"\n")
            self.digest.update(f"{role}:{text}".encode())

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                (self.digest or hashlib.sha256()).hexdigest())


def summarize_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, missing turn numbers (``gaps``), turns by
    ``blank``, ``duplicate`` and ``truncated``, ``illegal`` neighbours, the repair's
    ``cost`` and edits (``audit``), and the digest of the repaired ``role:text`` lines.
    Nulls and odd rows count as in ``repair_conversations``."""
    edits = repair_conversations(turns, conv_col, turn_col, role_col, text_col)
    names = ("gaps", *FAULTS, "illegal", "cost")
    schema = T.StructType([edits.schema[conv_col], *[T.StructField(name, T.LongType()) for name in names],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
            types = [conv_type, *[pa.int64()] * len(names), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        summary, current, conv_type = None, None, None
        for batch in batches:
            conv_type, rows = batch.schema.field(0).type, []
            for conv, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conv != current:
                    if summary is not None:
                        rows.append((current, *summary.row()))
                    summary, current = Summary(), conv
                summary.add(*edit)
            if rows:
                yield batch_of(rows, conv_type)
        if summary is not None:
            yield batch_of([(current, *summary.row())], conv_type)

    return edits.mapInArrow(summarize, schema)
