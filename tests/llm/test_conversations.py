import itertools
import re

import pytest

from starloom.llm.conversations import cheapest_edits, find_edits, repair_report, repaired

TURNS = "conv_id bigint, turn int, role string, text string, _id string"
COST = {"D": 3, "I": 2, "K": 0, "R": 2}


def best_by_trying_all(turns):
    """The cheapest edits of a few turns, ties by their letters, from every sequence of edits with up to three insertions."""
    kinds, found = [turns[i:i + 2] for i in range(0, len(turns), 2)], []
    for letters in itertools.product("DKR", repeat=len(kinds)):
        if any(f in "bd" and x != "D" for x, (_, f) in zip(letters, kinds)):
            continue
        late = sum(f == "t" and x != "D" for x, (_, f) in zip(letters, kinds))
        for gaps in itertools.product(range(3), repeat=len(kinds) + 1):
            if sum(gaps) > 3:
                continue
            edits = "".join("I" * g + x for g, x in zip(gaps, letters)) + "I" * gaps[-1]
            of_turn = iter(kinds)
            roles = []
            for x in edits:
                initial = next(of_turn)[0] if x != "I" else ""
                if x != "D":
                    roles.append(initial if x == "K" else "ua")
            if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in itertools.product(*roles)):
                found.append((sum(COST[x] for x in edits) + late, edits))
    return min(found)


@pytest.mark.parametrize("turns", ["", "u-", "a-", "s-", "s-u-", "a-u-a-", "u-u-a-", "u-a-s-", "u-ata-u-", "ububa-", "-tu-ad", "s-s-u-a-", "uta-utu-"])
def test_edits_equal_the_best_of_all(turns):
    assert cheapest_edits(turns) == best_by_trying_all(turns)


def test_long_conversations_need_no_long_integers():
    turns = "u-a-utatu-u-a-a-s-" * 60
    assert cheapest_edits(turns, block=7) == cheapest_edits(turns, block=len(turns))


def test_odd_turns(spark):
    """Null, blank, repeated and very long turns in made-up conversations."""
    rows = [
        (1, 0, "user", "Hello there.", "x"), (1, 1, "assistant", "Good day!", "x"),
        (2, None, "user", "Hm?", "x"), (2, 5, "user", "Hm?", "x"), (2, 7, "assistant", "long " * 200_000 + "end.", "x"),
        (3, 0, None, None, "x"), (3, 0, None, None, "x"),
        (None, 0, "assistant", "Cut off", "x"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r["conv_id"]: tuple(r)[1:] for r in find_edits(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 0, 1, 0, 1, 3, "KDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 1, 0, 3, "D"),
    }
    after = repaired(turns, find_edits(turns)).where("conv_id = 2").orderBy("turn").collect()
    assert [(r["turn"], r["role"], len(r["text"])) for r in after] == [(0, "user", 3), (1, "assistant", 1_000_004)]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Made up.", "x"), (2, 0, "user", "Made up.", "x")], TURNS)
    report = {r["conv_id"]: r for r in repair_report(turns.where("conv_id = 1"), turns).collect()}
    assert report[1]["audit"] == "KI" and report[2]["audit"] == "" and report[2]["cost"] == 0
    assert report[2]["repaired_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
