"""Repair the structure of conversations by the cheapest edits of their turns.

A sound conversation has at most one system turn, at its start, then user and
assistant turns in pairs. Blank and repeated turns must go; cut-off turns cost
extra to keep. The cheapest edits follow from the costs of finishing from each
grammar state. Lowered by their minimum, these costs take few different
values, so a table holds how every block of ``BLOCK`` turns changes them: a
conversation is read from its end in steps of a whole block. Each block is then
expanded backward once more to choose its edits from the conversation's start,
which settles ties the same way wherever blocks begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgrid.llm.mixing import running_sums
from railgrid.operators.graph import cut_lineage

#: What edits cost: Keep, Rerole, Delete and Insert, and what a cut-off turn costs that isn't deleted.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Turns whose joint effect the table holds.
BLOCK = 4

#: A turn's role initial (``o`` for any other role) and its fault, written as one letter.
ROLES, FAULTS = "suao", ("none", "truncated", "removed")
LETTERS = "abcdefghijkl"
#: Grammar states: what the sound part of the conversation ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: For each state, the one role that an inserted or renamed turn may have there, and the state it leads to.
NEXT_TURN = {NOTHING: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}

Costs = tuple[int, int, int, int]
#: The costs of finishing after the last turn: an open pair is completed by inserted turns.
FINISHED: Costs = (0, 2 * INSERT, INSERT, 0)


def moves(letter: int, after: Costs, state: int) -> list[tuple[int, str, str, int]]:
    """(cost to the end, edit, new role, next state) of every edit that deals with a turn in a state."""
    role, fault = ROLES[letter // 3], FAULTS[letter % 3]
    found = [(DELETE + after[state], "D", "-", state)]
    if fault == "removed":
        return found
    extra = CUT_OFF if fault == "truncated" else 0
    turn, to = NEXT_TURN[state]
    if role == turn:
        found.append((KEEP + extra + after[to], "K", role, to))
    if role == "s" and state == NOTHING:
        found.append((KEEP + extra + after[SYSTEM], "K", role, SYSTEM))
    found.append((REROLE + extra + after[to], "R", turn, to))
    return found


def costs_before(letter: int, after: Costs) -> Costs:
    """Costs of finishing from each state before a turn, given those after it. Turns may be inserted first."""
    costs = [min(moves(letter, after, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[NEXT_TURN[state][1]]) for state in range(4)]
    return tuple(costs)


def lowered(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


class RepairTables:
    """All cost vectors that can occur, numbered, and how turns and blocks of turns change them."""

    def __init__(self):
        self.vectors, self.number = [FINISHED], {FINISHED: 0}
        changes = []
        for after in self.vectors:
            changes.append([])
            for letter in range(len(LETTERS)):
                before = lowered(costs_before(letter, after))
                if before not in self.number:
                    self.number[before] = len(self.vectors)
                    self.vectors.append(before)
                changes[-1].append(self.number[before])
        #: By letter and vector after the turn: the vector before it.
        self.turn = np.array(changes, np.int32).T
        #: The same for every block of turns, numbered with its first turn leading.
        self.block = self.turn
        for _ in range(BLOCK - 1):
            self.block = self.turn[:, self.block].reshape(-1, len(self.vectors))
        self.choice = {
            (letter, v, state): self.choose(letter, after, state)
            for (v, after), letter, state in product(enumerate(self.vectors), range(len(LETTERS)), range(4))
        }

    @staticmethod
    def choose(letter: int, after: Costs, state: int) -> tuple[str, str, int]:
        """The cheapest edits up to and including a turn, their new roles and the state reached; of equal ones the first by letter."""
        edits = roles = ""
        before = costs_before(letter, after)
        while True:
            turn, to = NEXT_TURN[state]
            options = [*moves(letter, after, state), (INSERT + before[to], "I", turn, to)]
            _, edit, role, state = min(options)
            edits, roles = edits + edit, roles + role
            if edit != "I":
                return edits, roles, state

    def repair(self, letters: str) -> tuple[str, str]:
        """The edits of a conversation and the role that each leaves (``-`` for none), one letter each."""
        turns = np.frombuffer(letters.encode(), np.uint8).astype(np.int64) - ord(LETTERS[0])
        odd = len(turns) % BLOCK
        blocks = turns[odd:].reshape(-1, BLOCK) @ (len(LETTERS) ** np.arange(BLOCK - 1, -1, -1))
        after, ends = 0, [0]
        for number in blocks[::-1].tolist():
            after = int(self.block[number, after])
            ends.append(after)
        ends.reverse()
        state, edits, roles = NOTHING, [], []
        for part, end in zip([turns[:odd], *turns[odd:].reshape(-1, BLOCK)], ends, strict=True):
            vectors = [end]
            for letter in part[:0:-1]:
                vectors.append(int(self.turn[letter, vectors[-1]]))
            for letter, vector in zip(part.tolist(), vectors[::-1], strict=False):
                edit, role, state = self.choice[letter, vector, state]
                edits.append(edit)
                roles.append(role)
        while state in (SYSTEM, USER):
            role, state = NEXT_TURN[state]
            edits.append("I")
            roles.append(role)
        return "".join(edits), "".join(roles)


@lru_cache
def repair_tables() -> RepairTables:
    return RepairTables()


def repair_letters(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Edits, roles and the turn that each edit deals with (null for an inserted one), for each conversation."""
    repair = lru_cache(100_000)(repair_tables().repair)
    for letters in batches:
        found = pd.DataFrame([repair(text) for text in letters], columns=["edits", "roles"])
        yield found.assign(at=[turns_of(edits) for edits in found["edits"]])


def turns_of(edits: str) -> list[int | None]:
    turn = iter(range(len(edits)))
    return [None if edit == "I" else next(turn) for edit in edits]


def judged_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, at, fault): each turn's place in its conversation and its first fault.

    Turns follow by number, nulls first; turns alike in number by role and
    text. Null roles and texts are empty. A ``blank`` text has no visible
    character, a ``duplicate`` repeats role and text of an earlier turn, and a
    ``truncated`` one doesn't end with a full stop, exclamation or question mark.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    keyed = filled.withColumns({"numbered": F.col("turn").isNotNull(), "one": F.lit(1), "digest": F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)})
    placed = cut_lineage(running_sums(keyed, ["conv_id"], ["numbered", "turn", "role", "text"], {"at": "one"}))
    first = placed.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    repeated = cut_lineage(first.where("n > 1"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest"))
    visible = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(visible == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(~visible.isin(".", "!", "?"), "truncated").otherwise("none")
    )
    return placed.join(repeated, same, "left").select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def turn_letter(role: str, fault: str) -> Column:
    """A turn's role initial and fault as one letter of LETTERS."""
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    level = F.when(F.col(fault) == "none", 1).when(F.col(fault) == "truncated", 2).otherwise(3)
    return F.substring(F.lit(LETTERS), kind * 3 + level, F.lit(1))


def repair_conversations(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of conversations given as ``judged_turns``.

    Returns the conversations (conv_id, edits: one letter per edit) and the
    edits (conv_id, step, edit, turn, role, text, fault). The role is the new
    one, ``-`` for a deleted turn; an inserted turn has no number, fault or
    text. Only a letter per turn is gathered for a conversation, never its texts.
    """
    in_order = F.array_sort(F.collect_list(F.struct("at", turn_letter("role", "fault").alias("letter"))))
    letters = judged.groupBy("conv_id").agg(in_order.alias("turns"))
    repair = F.pandas_udf(repair_letters, "edits string, roles string, at array<long>")
    repaired = cut_lineage(letters.select("conv_id", repair(F.array_join("turns.letter", "")).alias("repair")).select("conv_id", "repair.*"))
    steps = repaired.select(F.col("conv_id").alias("_conv"), "edits", "roles", F.posexplode("at").alias("step", "_at"))
    letter = [F.substring(c, F.col("step") + 1, F.lit(1)) for c in ("edits", "roles")]
    steps = steps.select("_conv", "step", "_at", letter[0].alias("edit"), letter[1].alias("initial"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at"))
    renamed = F.when(F.col("edit") == "K", F.col("role")).when(F.col("initial") == "u", "user").when(F.col("initial") == "a", "assistant").otherwise("-")
    edited = steps.join(judged, same, "left").select(
        F.col("_conv").alias("conv_id"), "step", "edit", "turn", renamed.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault"
    )
    return repaired.select("conv_id", "edits"), edited


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text of every conversation.

    Columns: conv_id; gaps (missing turn numbers); blank, duplicate and
    truncated (turns by first fault); illegal (neighbours whose roles can't
    follow each other); cost; audit (the edits); and repaired_sha256 over the
    repaired turns as ``role:text`` lines, for which they come together in one row.
    """
    judged = cut_lineage(judged_turns(turns))
    conversations, edited = repair_conversations(judged)
    initial = F.substring("role", 1, 1)
    pair = F.concat("before", initial)
    in_order = Window.partitionBy("conv_id").orderBy("at")
    faults = (
        judged.withColumn("before", F.lag(initial).over(in_order))
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
            F.count_if((F.col("at") > 0) & ~pair.isin("su", "ua", "au")).alias("illegal"),
        )
    )
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).otherwise(
        F.when(F.col("edit") == "R", REROLE).otherwise(KEEP) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0)
    )
    kept = F.when(F.col("edit") != "D", F.struct("step", F.concat_ws(":", "role", "text").alias("line")))
    repaired = edited.groupBy("conv_id").agg(F.sum(price).alias("cost"), F.array_sort(F.collect_list(kept)).alias("lines"))
    named = [df.withColumnRenamed("conv_id", f"_{i}") for i, df in enumerate((conversations, repaired))]
    joined = faults.join(named[0], F.col("conv_id").eqNullSafe(F.col("_0"))).join(named[1], F.col("conv_id").eqNullSafe(F.col("_1")))
    return joined.select(
        *faults.columns, "cost", F.col("edits").alias("audit"), F.sha2(F.array_join("lines.line", "\n"), 256).alias("repaired_sha256")
    )
