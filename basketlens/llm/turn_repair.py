"""Repairing the turn structure of conversations by their cheapest edits.

A conversation should read: perhaps one system turn, then user and assistant in turn. Blank
and repeated turns must go; others can stay, take another role or go, and turns without text
can be put in. Dynamic programming over the turns in order finds the cheapest edits:

1. Turns are dealt by conversation and sorted. A task streams through them with the four
   states that the output can be in, so that its memory doesn't grow with a conversation,
   and writes for every turn one number that tells how each state was reached.
2. These numbers, a few bytes for each turn, are read back from the last to the first and
   become a plan of edits.
3. The plan travels ahead of the turns through the same sort, and a second stream applies it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import stored

NO_TURN = -(1 << 63)  # sorts before every turn number
CHUNK_TURNS = 50_000  # turns whose steps or edits make one row between the passes
RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; CUT_OFF for each turn that stays without its end
# States of the output: nothing yet, after system, after user, after assistant. It may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
TO_END = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
EDITS = ["I" * n + last for n in range(4) for last in "DKR"]
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
SORTED = ("turn", "role", "head", "content")
PLACED = "conv string, turn long, role string, head string, content binary, chunk long"


def _moves(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Cheapest edits of one turn between each two states: state before, after, cost, edits."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    late = CUT_OFF if fault == "truncated" else 0
    for before in range(4):
        state = before
        for n in range(4):
            if n:
                state = FOLLOWING[state, NEXT_ROLE[state][0]]
            ways = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                ways.append((FOLLOWING[state, NEXT_ROLE[state][0]], RETYPE + late, "R"))
                if (state, initial) in FOLLOWING:
                    ways.append((FOLLOWING[state, initial], late, "K"))
            for after, cost, edit in ways:
                way = (cost + n * INSERT, "I" * n + edit)
                best[before, after] = min(way, best.get((before, after), way))
    return [(before, after, cost, edits) for (before, after), (cost, edits) in best.items()]


MOVES = {(initial, fault): _moves(initial, fault) for initial in ("s", "u", "a", "") for fault in ("", *FAULTS)}


class CheapestPaths:
    """The cheapest edits into each state, turn by turn.

    Of equally cheap ones the alphabetically first edits win. No path is the beginning of another one
    with as many turns, so their order (``rank``) is settled by the turns so far.
    """

    def __init__(self):
        self.paths = {START: (0, 0)}  # state: cost, rank

    def step(self, initial: str, fault: str) -> int:
        """Add a turn; returns for each state six bits: the state before and the edits."""
        found: dict[int, tuple] = {}
        for before, after, cost, edits in MOVES[initial if initial in ("s", "u", "a") else "", fault]:
            if before in self.paths:
                sofar, rank = self.paths[before]
                way = (sofar + cost, rank, edits, before)
                if after not in found or way < found[after]:
                    found[after] = way
        order = sorted(found, key=lambda state: found[state][1:3])
        self.paths = {state: (found[state][0], place) for place, state in enumerate(order)}
        return sum((way[3] + 4 * EDITS.index(way[2])) << 6 * state for state, way in found.items())

    def end(self) -> tuple[int, int]:
        """Cost and last state of the whole conversation."""
        cost, _, state = min((cost + INSERT * len(TO_END[s]), rank, s) for s, (cost, rank) in self.paths.items())
        return cost, state


def planned_edits(steps: list[int], state: int) -> tuple[list[str], int]:
    """Edits of each of these turns if they end in ``state``, and the state before them."""
    edits = []
    for step in reversed(steps):
        way = step >> 6 * state & 63
        edits.append(EDITS[way // 4])
        state = way % 4
    return edits[::-1], state


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their conversation as text (NULL: empty) and what puts them in order: number, role, text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
                        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.substring(text, 1, 32).alias("head"), F.unhex(F.md5(text)).alias("content"), text.alias("text"))


def own_fault(text: Column) -> Column:
    """Whether a text is blank or lacks the end of its last sentence; else empty."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))


class TurnStream:
    """The conversation that a stream of sorted turns is in, with its cheapest paths and counts."""

    def __init__(self, conv: str):
        self.conv, self.chunk, self.first, self.steps = conv, 0, (), []
        self.paths, self.counts = CheapestPaths(), dict.fromkeys(COUNTS, 0)
        self.last, self.turn = None, NO_TURN

    def add(self, key: tuple, initial: str, fault: str) -> None:
        if not self.steps:
            self.first = key
        self.steps.append(self.paths.step(initial, fault))
        if fault:
            self.counts[fault] += 1
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if key[0] != self.turn != NO_TURN:
            self.counts["gaps"] += key[0] - self.turn - 1
        self.last, self.turn = initial, key[0]

    def close_chunk(self, last: bool) -> tuple:
        """The row of the turns since the last chunk; ``state`` is -1 but at the end."""
        state = -1
        if last:
            self.counts["cost"], state = self.paths.end()
        row = (self.conv, *self.first, self.chunk, self.steps, state, *self.counts.values())
        self.chunk, self.steps = self.chunk + 1, []
        return row


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row of steps for each chunk of sorted turns."""
    columns = ["conv", *SORTED, "chunk", "steps", "state", *COUNTS]
    current = None
    for batch in batches:
        out = []
        for conv, *key, initial, fault in batch.itertuples(index=False, name=None):
            if current and (current.conv != conv or len(current.steps) == CHUNK_TURNS):
                out.append(current.close_chunk(last=current.conv != conv))
            if not current or current.conv != conv:
                current = TurnStream(conv)
            current.add(tuple(key), initial, fault)
        yield pd.DataFrame(out, columns=columns)
    if current:
        yield pd.DataFrame([current.close_chunk(last=True)], columns=columns)


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the steps of each conversation from its last chunk to its first."""
    state = START
    for batch in batches:
        plans = []
        for steps, end in zip(batch["steps"], batch["state"]):
            state = end if end >= 0 else state
            ending = TO_END[end] if end >= 0 else ""
            edits, state = planned_edits(steps.tolist(), state)
            plans.append("".join(edits) + ending)
        yield batch[["conv", *SORTED, "chunk"]].assign(plan=plans)


class RepairedTurns:
    """Applies the plan of one conversation to its turns as they come."""

    def __init__(self, conv: str):
        self.conv, self.plan, self.at, self.state, self.place = conv, "", 0, START, 0

    def extend(self, plan: str) -> None:
        self.plan, self.at = self.plan[self.at:] + plan, 0

    def _put(self, edit: str, role: str, text: str) -> tuple:
        if edit != "D":
            self.state = FOLLOWING[self.state, role[:1]]
        self.place += 1
        return self.conv, self.place - 1, edit, role, text

    def _inserted(self, count: int) -> Iterator[tuple]:
        self.at += count
        for _ in range(count):
            yield self._put("I", NEXT_ROLE[self.state], "")

    def _insertions(self) -> int:
        end = self.at
        while self.plan[end:end + 1] == "I":
            end += 1
        return end - self.at

    def apply(self, role: str, text: str) -> Iterator[tuple]:
        yield from self._inserted(self._insertions())
        edit = self.plan[self.at]
        self.at += 1
        yield self._put(edit, NEXT_ROLE[self.state] if edit == "R" else role, text)
        # Only the last turn of a conversation has nothing but insertions after it.
        if self.at + (count := self._insertions()) == len(self.plan):
            yield from self._inserted(count)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Plans and turns in one sorted stream; each plan comes before its turns."""
    current = None
    for batch in batches:
        out = []
        for conv, is_turn, role, text in batch.itertuples(index=False, name=None):
            if current is None or current.conv != conv:
                current = RepairedTurns(conv)
            if is_turn:
                out.extend(current.apply(role, text))
            else:
                current.extend(text)
        yield pd.DataFrame(out, columns=["conv", "place", "edit", "role", "text"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits and a hash of what is left, for each conversation of a stream of repaired turns."""
    conv, audit, digest, empty = None, [], hashlib.sha256(), True
    for batch in _repaired(batches):
        out = []
        for own, _, edit, role, text in batch.itertuples(index=False, name=None):
            if own != conv:
                if conv is not None:
                    out.append((conv, "".join(audit), digest.hexdigest()))
                conv, audit, digest, empty = own, [], hashlib.sha256(), True
            audit.append(edit)
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield pd.DataFrame(out, columns=["conv", "audit", "repaired_sha256"])
    if conv is not None:
        yield pd.DataFrame([(conv, "".join(audit), digest.hexdigest())], columns=["conv", "audit", "repaired_sha256"])


def repair_steps(turns: DataFrame) -> DataFrame:
    """Steps of each chunk of turns; the last chunk of a conversation has its counts of faults and its cost."""
    seen = F.row_number().over(Window.partitionBy("conv", "role", "content").orderBy("turn")) > 1
    facts = (ordered_turns(turns).select("conv", *SORTED, own_fault(F.col("text")).alias("own"))
             .repartition("conv").withColumn("seen", seen).sortWithinPartitions("conv", *SORTED, "seen")
             .select("conv", *SORTED, F.substring("role", 1, 1).alias("initial"),
                     F.when((F.col("own") != "blank") & F.col("seen"), "duplicate").otherwise(F.col("own")).alias("fault")))
    return stored(facts.mapInPandas(_steps, f"{PLACED}, steps array<int>, state int, {', '.join(f'{c} long' for c in COUNTS)}"), "repair-steps")


def _with_plans(turns: DataFrame, steps: DataFrame) -> DataFrame:
    """The sorted stream that :func:`_repaired` reads."""
    plans = (steps.select("conv", *SORTED, "chunk", "steps", "state").repartition("conv")
             .sortWithinPartitions("conv", F.desc("chunk")).mapInPandas(_plans, f"{PLACED}, plan string"))
    order = ["conv", *SORTED, "is_turn", "chunk"]
    both = (plans.withColumn("is_turn", F.lit(False)).withColumnRenamed("plan", "text")
            .unionByName(ordered_turns(turns).withColumns({"is_turn": F.lit(True), "chunk": F.lit(0).cast("long")})))
    return both.repartition("conv").sortWithinPartitions(*order).select("conv", "is_turn", "role", "text")


def repair_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place, edit, role, text: every turn with its edit, and the inserted ones.

    ``edit`` is K (kept), R (other role), D (to be dropped) or I (inserted, without text);
    without the D rows, each conversation reads system?, user, assistant, user, ... , assistant.
    Turns without a number come first; turns of one number go by role, then text. NULL
    texts are blank, a NULL role fits nowhere, and turns without a conv_id are one conversation.
    """
    kind = turns.schema["conv_id"].dataType
    repaired = _with_plans(turns, repair_steps(turns)).mapInPandas(_repaired, "conv string, place long, edit string, role string, text string")
    return repaired.select(F.when(F.col("conv") != "", F.expr("substring(conv, 2)").cast(kind)).alias("conv_id"), "place", "edit", "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and a hash of the repaired turns for each conv_id of ``conversations``.

    ``gaps`` counts missing turn numbers between the first and the last. A turn counts for
    its first fault. Conversations without turns have zeros, no edits and the hash of nothing.
    """
    steps = repair_steps(turns)
    digests = _with_plans(turns, steps).mapInPandas(_digests, "conv string, audit string, repaired_sha256 string")
    found = steps.where("state >= 0").select("conv", *COUNTS).join(digests, "conv")
    asked = conversations.select("conv_id").distinct()
    asked = asked.withColumn("conv", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")))
    return asked.join(found, "conv", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
