"""Repair of conversations whose turns break the order of roles.

A sound conversation is nothing at all, or an optional system turn and then pairs of a user and an
assistant turn. The grammar is parsed as by an LR parser, but where a turn doesn't fit, it may also be deleted
or given another role, and an empty turn may be inserted, each at a price. All these choices live side by side in a
graph-structured stack: stacks share what lies below their tops. What may follow depends in this grammar
on the top alone, so of stacks with equal tops only the best is kept, by cost and then by the letters of
its edits; of the texts, only turns whose edit still differs between tops are held.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ripple.llm.batches import map_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a truncated turn that stays
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# The grammar: talk = [s] pairs | nothing; pairs = pairs pair | pair; pair = u a. States of its LR parser by what
# they have read; a state that ends a rule is left at once, by the rule's length and its left side.
START, SYSTEM, USER, PAIRS, PAIR_END, PAIR, MORE_PAIRS = range(7)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIR_END}
REDUCE = {PAIR_END: (2, "pair"), PAIR: (1, "pairs"), MORE_PAIRS: (2, "pairs")}
GO_TO = {(START, "pair"): PAIR, (SYSTEM, "pair"): PAIR, (PAIRS, "pair"): MORE_PAIRS, (START, "pairs"): PAIRS, (SYSTEM, "pairs"): PAIRS}
ACCEPTING = (START, PAIRS)
# Whatever may follow these tops may also follow whole pairs, at most for this price: a system turn would have to go.
COVERED_BY_PAIRS = {START: COSTS[DELETE], SYSTEM: 0}

_HELD = 256  # turns kept before those whose edit is settled are given out

Stack = tuple  # (state, the stack below)
Tops = dict[int, tuple[int, str, Stack]]  # by state: cost, edits since the last turn given out, stack


def _shift(stack: Stack, initial: str) -> Stack | None:
    """The stack after one more turn, all complete rules reduced; None if the turn doesn't fit."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        length, left = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GO_TO[stack[0], left], stack)
    return stack


def _offer(tops: Tops, cost: int, edits: str, stack: Stack | None) -> bool:
    """Merge a stack into those with the same top; true if it is the best of them."""
    if stack is None:
        return False
    known = tops.get(stack[0])
    if known is not None and known[:2] <= (cost, edits):
        return False
    tops[stack[0]] = (cost, edits, stack)
    return True


def _with_inserts(tops: Tops) -> Tops:
    changed = True
    while changed:
        changed = False
        for cost, edits, stack in list(tops.values()):
            for initial in "ua":
                changed |= _offer(tops, cost + COSTS[INSERT], edits + INSERT, _shift(stack, initial))
    return tops


def _read(tops: Tops, initial: str, fault: str | None) -> Tops:
    """The tops after one turn of the conversation."""
    after: Tops = {}
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for cost, edits, stack in tops.values():
        _offer(after, cost + COSTS[DELETE], edits + DELETE, stack)
        if fault not in (BLANK, DUPLICATE):
            _offer(after, cost + COSTS[KEEP] + extra, edits + KEEP, _shift(stack, initial))
            for other in "ua":
                _offer(after, cost + COSTS[REROLE] + extra, edits + REROLE, _shift(stack, other))
    after = _with_inserts(after)
    for state, price in COVERED_BY_PAIRS.items():  # tops that can no longer win would keep every turn in memory
        if state in after and after[state][0] > after[PAIRS][0] + price:
            del after[state]
    return after


@dataclass
class _Conversation:
    """One conversation while its turns stream by."""

    key: object
    tops: Tops = field(default_factory=lambda: _with_inserts({START: (0, "", (START, None))}))
    seen: set[bytes] = field(default_factory=set)
    held: list[tuple] = field(default_factory=list)
    last_initial: str = ""

    def fault(self, role: str, text: str, shape: str) -> str | None:
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        known = mark in self.seen
        self.seen.add(mark)
        if shape == BLANK:
            return BLANK
        return DUPLICATE if known else shape or None

    def add(self, turn: int | None, role: str, text: str, shape: str) -> Iterator[tuple]:
        fault = self.fault(role, text, shape)
        self.held.append((turn, role, text, fault))
        self.tops = _read(self.tops, role[:1], fault)
        if len(self.held) % _HELD == 0:
            yield from self._settle(os.path.commonprefix([edits for _, edits, _ in self.tops.values()]))

    def end(self) -> Iterator[tuple]:
        yield from self._settle(min(self.tops[s][:2] for s in ACCEPTING if s in self.tops)[1])

    def _settle(self, edits: str) -> Iterator[tuple]:
        """Give out the turns that ``edits`` covers; the order of roles tells which role an edit gave."""
        rows = iter(self.held)
        for edit in edits:
            turn, found, text, fault = (None, None, "", None) if edit == INSERT else next(rows)
            role = found
            if edit in (REROLE, INSERT):
                role = "assistant" if self.last_initial == "u" else "user"
            if edit != DELETE:
                self.last_initial = role[:1]
            cost = COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            yield self.key, turn, found, fault, edit, cost, None if edit == DELETE else role, text
        self.held = list(rows)
        self.tops = {state: (cost, all_edits[len(edits):], stack) for state, (cost, all_edits, stack) in self.tops.items()}


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    talk = None
    for batch in batches:
        for key, turn, role, text, shape in zip(*(c.to_pylist() for c in batch.columns)):
            if talk is None or key != talk.key:
                if talk is not None:
                    yield from talk.end()
                talk = _Conversation(key)
            yield from talk.add(turn, role, text, shape)
    if talk is not None:
        yield from talk.end()


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Every turn of ``turns`` with its edit, and the inserted ones, in order within each conversation.

    Columns: the key, ``turn``, ``found_role``, ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), ``edit`` (K keep, R new
    role, D delete, I insert), ``cost``, ``role`` (null if deleted) and ``text``. The edits of a conversation have the least total cost;
    among equals, the letters that come first. Blank turns and repetitions of an earlier turn are always deleted.

    Turns are taken in order of ``turn``, nulls first, then of role and text. Null roles and texts count as one space; rows without a
    key form one conversation; no rows give no rows; other columns are ignored. A conversation is read as a stream by one task, which keeps 16
    bytes a turn to know repetitions, but neither its texts nor its edits as a whole.
    """
    blank = F.lit(" ")
    text = F.coalesce(F.col("text"), blank)
    last = F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1)
    shape = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise("")
    rows = turns.select(F.col(key), F.col("turn").cast("long"), F.coalesce(F.col("role"), blank).alias("role"), text.alias("text"))
    rows = rows.repartition(key).sortWithinPartitions(key, "turn", "role", "text").withColumn("shape", shape)
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType)] + T.StructType.fromDDL(
        "turn long, found_role string, fault string, edit string, cost long, role string, text string").fields)
    arrow = to_arrow_schema(schema)
    return map_batches(rows, lambda b: _batches(_repaired(b), arrow), schema)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Fold the rows of :func:`repaired_turns`, which come conversation by conversation, into one row each."""
    key, state = None, None

    def result() -> tuple:
        spread = state["last"] - state["first"] + 1 - state["distinct"] if state["distinct"] else 0
        return (key, spread, state[BLANK], state[DUPLICATE], state[TRUNCATED], state["illegal"], state["cost"], "".join(state["audit"]), state["sha"].hexdigest())

    for batch in batches:
        for row_key, turn, found, fault, edit, cost, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or row_key != key:
                if state is not None:
                    yield result()
                key = row_key
                state = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, "illegal": 0, "cost": 0, "audit": [], "sha": hashlib.sha256(),
                         "first": None, "last": None, "distinct": 0, "before": None, "turns": 0}
            if found is not None:
                if state["before"] is not None and state["before"] + found[:1] not in ("su", "ua", "au"):
                    state["illegal"] += 1
                state["before"] = found[:1]
            if turn is not None and turn != state["last"]:  # turns rise, so a new number is one not seen before
                state["first"] = turn if state["first"] is None else state["first"]
                state["last"] = turn
                state["distinct"] += 1
            if fault:
                state[fault] += 1
            state["cost"] += cost
            state["audit"].append(edit)
            if role is not None:
                state["sha"].update(f"{chr(10) if state['turns'] else ''}{role}:{text}".encode())
                state["turns"] += 1
    if state is not None:
        yield result()


def conversation_reports(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired text.

    ``gaps`` counts missing turn numbers between the first and the last, ``blank``, ``duplicate`` and ``truncated`` the turns with that
    fault, ``illegal`` the neighbours whose roles may not follow each other. ``audit`` holds the letters of the edits in order and
    ``repaired_sha256`` the SHA-256 of the repaired turns, written as ``role:text`` lines. See :func:`repaired_turns` for odd rows.
    """
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType)] + T.StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string").fields)
    arrow = to_arrow_schema(schema)
    return map_batches(repaired_turns(turns, key), lambda b: _batches(_reports(b), arrow, 256), schema)
