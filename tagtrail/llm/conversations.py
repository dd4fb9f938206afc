"""Repair of conversation structure: faulty turns are found and the cheapest edits restore the order of roles.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns in
alternation. The edits are keeping a turn (K), giving it the other role (R), deleting it (D) and inserting an
empty turn (I); :data:`COSTS` has their costs. Turns without text and repeats of an earlier turn have to go,
and keeping a turn that breaks off costs extra.

Spark deals the turns by conversation and sorts them by turn number. Each task then reads its turns as a
stream and carries the state of a dynamic program from batch to batch: for each of the four places in the role
order, the cheapest edits so far. Only the differences between these four matter for what follows, and there
are few combinations of them, so a step is one table lookup and its backpointers are one small number.
Backpointers and texts of long conversations spill to a private file of the task until the last turn decides.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

BLANKS = " \t\n\x0b\f\r"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

# Places in the role order, and the one that each role leads to from them.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The role that a changed or inserted turn gets at each place.
NEEDED = ["user", "user", "assistant", "user"]
# Empty turns that complete a conversation which stops at each place.
MISSING = [0, 2, 1, 0]

# Characters of text that one conversation, or one batch of results, keeps in memory.
MEMORY_CHARS = 4_000_000


class Spill:
    """A list whose older items lie in a private temporary file, to be read from either end."""

    def __init__(self):
        self.recent, self.size, self.file, self.starts = [], 0, None, []

    def append(self, item, size: int) -> None:
        self.recent.append(item)
        self.size += size
        if self.size > MEMORY_CHARS:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.recent, self.file)
            self.recent, self.size = [], 0

    def _chunk(self, start: int) -> list:
        self.file.seek(start)
        return pickle.load(self.file)

    def __iter__(self) -> Iterator:
        for start in self.starts:
            yield from self._chunk(start)
        yield from self.recent

    def __reversed__(self) -> Iterator:
        yield from reversed(self.recent)
        for start in reversed(self.starts):
            yield from reversed(self._chunk(start))


class EditProgram:
    """The dynamic program as a machine whose states and steps are numbered when they first occur.

    A state has, for each place, the cost above the cheapest place and the rank of its edits among those of
    the other places in alphabetical order; equal costs go to the alphabetically first edits. Edits that end
    with the same turn are never the beginning of one another, so the ranks decide all later comparisons.
    """

    def __init__(self):
        first = ((0, None, None, None), (0, 0, 0, 0))
        self.states, self.numbers = [first], {first: 0}
        self.steps: list[tuple[int, int, list]] = []
        self.known: dict[tuple[int, str, str | None], int] = {}

    def step(self, state: int, initial: str, fault: str | None) -> int:
        """Number of the step from ``state`` over a turn whose role has this initial."""
        key = (state, initial if initial in ("s", "u", "a") else "", fault)
        if key not in self.known:
            self.known[key] = len(self.steps)
            self.steps.append(self._step(*key))
        return self.known[key]

    def _step(self, state: int, initial: str, fault: str | None) -> tuple[int, int, list]:
        costs, ranks = self.states[state]
        best: list = [None] * 4
        for before, cost in enumerate(costs):
            place, edits = before, ""
            while cost is not None and len(edits) < 3:
                options = [("D", place)]
                if fault not in ("blank", "duplicate"):
                    options += [("R", FOLLOWS[place][NEEDED[place][0]]), ("K", FOLLOWS[place].get(initial))]
                for edit, after in options:
                    if after is None:
                        continue
                    extra = TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
                    found = (cost + COSTS[edit] + extra, ranks[before], edits + edit, before)
                    best[after] = min(best[after] or found, found)
                place, edits, cost = FOLLOWS[place][NEEDED[place][0]], edits + "I", cost + COSTS["I"]
        least = min(b[0] for b in best if b)
        order = sorted((b[1:3] for b in best if b))
        reached = (tuple(b and b[0] - least for b in best), tuple(order.index(b[1:3]) if b else 0 for b in best))
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
        return self.numbers[reached], least, [b and (b[3], b[2]) for b in best]

    def last_place(self, state: int) -> int:
        """Where the cheapest complete conversation leaves its last turn."""
        costs, ranks = self.states[state]
        return min((cost + COSTS["I"] * MISSING[place], ranks[place], place) for place, cost in enumerate(costs) if cost is not None)[2]

    def edits(self, steps: Spill, state: int) -> bytearray:
        """The edits of a conversation in reverse order: follows the backpointers from the end."""
        place = self.last_place(state)
        found = bytearray(b"I" * MISSING[place])
        for number in reversed(steps):
            place, edits = self.steps[number][2][place]
            found += edits[::-1].encode()
        return found


REPAIRED = "fault string, edit string, old_role string, role string, text string"
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The rows of each conversation as a stream, which has to be read to its end before the next."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    waiting = next(rows, None)

    def of(conversation) -> Iterator[tuple]:
        nonlocal waiting
        while waiting is not None and waiting[0] == conversation:
            yield waiting
            waiting = next(rows, None)

    while waiting is not None:
        yield of(waiting[0])


def _map_conversations(ordered: DataFrame, schema: StructType, make: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """The rows that ``make`` yields for each conversation of ``ordered``, which holds them one after another."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for rows in _conversations(batches):
            for row in make(rows):
                made.append(row)
                size += 50 + len(row[-1] or "")
                if size > MEMORY_CHARS:
                    yield batch_of(made)
                    made, size = [], 0
        if made:
            yield batch_of(made)

    def batch_of(made: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def _repair(program: EditProgram, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of one conversation (conv_id, turn, role, text, fault) with their edits, and the insertions."""
    turns, steps, state = Spill(), Spill(), 0
    for row in rows:
        number = program.step(state, (row[2] or "")[:1], row[4])
        state = program.steps[number][0]
        turns.append(row, 50 + len(row[3] or ""))
        steps.append(number, 10)
    edits, place = program.edits(steps, state), START

    def insertions() -> Iterator[tuple]:
        nonlocal place
        while edits and edits[-1] == ord("I"):
            edits.pop()
            yield row[0], None, None, "I", None, NEEDED[place], ""
            place = FOLLOWS[place][NEEDED[place][0]]

    for conversation, turn, role, text, fault in turns:
        yield from insertions()
        edit = chr(edits.pop())
        given = NEEDED[place] if edit == "R" else role
        if edit != "D":
            place = FOLLOWS[place][given[0]]
        yield conversation, turn, fault, edit, role, given, text
    yield from insertions()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (``conv_id, turn, role, text``; others are ignored) with the edits that repair them.

    One row per turn or insertion, each conversation in one partition and in order: ``conv_id``, ``turn``,
    ``fault`` (blank, duplicate, truncated or null; the first that holds), ``edit`` (K, R, D or I), ``old_role``,
    ``role`` and ``text``. The repaired conversation is the rows that are not deleted (D). Turns with equal
    numbers are ordered by role and text, and turns without a number come first. Null texts are blank, null roles
    fit nowhere, and rows without a ``conv_id`` are one conversation.
    """
    said = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    # Repeats are counted before conversations come together, so that no task has to remember their texts.
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("nth", nth)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
    schema = StructType([*turns.select("conv_id", "turn").schema, *DataType.fromDDL(REPAIRED)])
    program = EditProgram()
    return _map_conversations(ordered.select("conv_id", "turn", "role", "text", fault.alias("fault")), schema, lambda rows: _repair(program, rows))


def _report(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts, edits and digest of one conversation of repaired rows, taken in one pass."""
    faults, turns, illegal, cost = Counter(), [None, None, 0], 0, 0
    audit, digest, role_before, empty = bytearray(), hashlib.sha256(), None, True
    for conversation, turn, fault, edit, old_role, role, text in rows:
        audit += edit.encode()
        cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "I":
            faults[fault] += 1
            initial = (old_role or " ")[:1]
            illegal += role_before is not None and role_before + initial not in ("su", "ua", "au")
            role_before = initial
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        if edit != "D":
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            empty = False
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
    counts = [faults[f] for f in ("blank", "duplicate", "truncated")]
    yield conversation, gaps, *counts, illegal, cost, audit.decode(), digest.hexdigest()


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of the result of :func:`repair_conversations`, which must keep its order.

    ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), turns that are ``blank``,
    ``duplicate`` or ``truncated``, ``illegal`` neighbours among the roles before the repair, ``cost`` and letters
    of the edits (``audit``), and the SHA-256 digest of the repaired turns as lines ``role:text``.
    """
    schema = StructType([*repaired.select("conv_id").schema, *DataType.fromDDL(REPORT)])
    return _map_conversations(repaired, schema, _report)
