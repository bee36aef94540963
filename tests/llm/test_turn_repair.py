"""Cheapest repairs against a search through all edits."""

import random
from functools import lru_cache

import pandas as pd
import pytest

from basketlens.llm import turn_repair
from basketlens.llm.turn_repair import CheapestPaths, planned_edits, repair_report, repair_turns

ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(turns):
    """Cost and alphabetically first edits; turns are (initial of the role, fault), and a state is the last initial put out."""
    expected = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at, last, inserted):
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def way(cost, edit, rest):
            ways.append((cost + rest[0], edit + rest[1]))
        if inserted < 4:
            way(3, "I", best(at, expected[last], inserted + 1))
        if at < len(turns):
            initial, fault = turns[at]
            late = 3 if fault == "truncated" else 0
            way(4, "D", best(at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                way(3 + late, "R", best(at + 1, expected[last], 0))
                if (last, initial) in ALLOWED:
                    way(late, "K", best(at + 1, initial, 0))
        return min(ways, default=(10**6, ""))
    return best(0, "", 0)


def test_edits_are_the_cheapest():
    dice = random.Random(5)
    for _ in range(1500):
        turns = tuple((dice.choice("suauat"), dice.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(dice.randrange(9)))
        paths = CheapestPaths()
        steps = [paths.step(*turn) for turn in turns]
        cost, state = paths.end()
        assert (cost, "".join(planned_edits(steps, state)[0]) + turn_repair.TO_END[state]) == cheapest(turns), turns


# Made-up turns: wrong, missing and repeated roles, blank and unfinished texts, missing numbers and ids.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi there."), (1, 1, "user", "Hi there."), (1, 4, "assistant", "Hello! "), (1, 5, "user", "Bye"),
    (2, None, None, "Who?"), (2, 7, "assistant", "Me."), (3, 1, "user", None), (3, 2, "user", " \n"), (None, 1, "tool", "Done."), (4, 2, "assistant", "Sure.")]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as edit", "1 as place", "2 as chunk")


def test_report(turns, spark):
    asked = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    report = {r.conv_id: tuple(r)[1:-1] for r in repair_report(turns, asked).collect()}
    assert report == {1: (2, 0, 1, 1, 1, 8, "KKDKD"), 2: (0, 0, 0, 0, 1, 3, "RK"), 3: (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 4, "D"),
                      4: (0, 0, 0, 0, 0, 3, "IK"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_repaired_turns(turns):
    rows = [(r.place, r.edit, r.role, r.text) for r in repair_turns(turns).where("conv_id in (2, 4)").orderBy("conv_id", "place").collect()]
    assert rows == [(0, "R", "user", "Who?"), (1, "K", "assistant", "Me."), (0, "I", "user", ""), (1, "K", "assistant", "Sure.")]


def test_long_conversations_pass_in_chunks(monkeypatch):
    """A conversation cut into chunks and batches gets the same plan as a whole one."""
    dice = random.Random(7)
    kinds = [(dice.choice("sua"), dice.choice(["", "", "blank", "truncated"])) for _ in range(90)]
    rows = pd.DataFrame([("=1", i, "", "", b"", *kind) for i, kind in enumerate(kinds)] + [("=2", 0, "", "", b"", "a", "")])

    def plan(chunk_turns, batch_rows):
        monkeypatch.setattr(turn_repair, "CHUNK_TURNS", chunk_turns)
        steps = pd.concat(turn_repair._steps(rows[i:i + batch_rows] for i in range(0, len(rows), batch_rows)))
        steps = steps.assign(steps=steps["steps"].map(pd.Series)).sort_values(["conv", "chunk"], ascending=[True, False])
        plans = pd.concat(turn_repair._plans(steps[i:i + 3] for i in range(0, len(steps), 3)))
        return plans.sort_values(["conv", "chunk"]).groupby("conv")["plan"].sum().to_dict()
    assert plan(7, 13) == plan(1000, 1000) == {"=1": cheapest(tuple(kinds))[1], "=2": "IK"}
