"""Conversation repair against a search that keeps whole edit strings.  All conversations are made up."""

import hashlib
import random

import pytest

from barsight.llm.conversations import ALLOWED, GIVEN, ROLES, cheapest_edits, repair, summary

SCHEMA = "conv_id long, turn long, role string, text string, position string, edit int"


def plain_search(turns):
    """Cheapest edits, first in the alphabet, with every candidate's string held in full."""

    def with_insertions(ways):
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                ways[GIVEN[state]] = min(ways.get(GIVEN[state], (99999, "")), (cost + 3, edits + "I"))
        return ways

    ways = with_insertions({"": (0, "")})
    for initial, fault in turns:
        new = {}
        for state, (cost, edits) in ways.items():
            options = [(state, cost + 4, "D")]
            if fault not in ("blank", "duplicate"):
                cost += 3 if fault else 0
                options.append((GIVEN[state], cost + 3, "R"))
                if initial and initial in ALLOWED[state]:
                    options.append((initial, cost, "K"))
            for target, total, edit in options:
                new[target] = min(new.get(target, (99999, "")), (total, edits + edit))
        ways = with_insertions(new)
    return min(way for state, way in ways.items() if state in ("", "a"))[1]


@pytest.mark.parametrize("roles", ["ua", "uas", "uuua", "u", "sx", "usaatu"])
def test_streamed_edits_equal_the_plain_search(roles):
    draw = random.Random(roles)
    for _ in range(400):
        faults = draw.choice([[None], [None, None, "truncated", "blank"], ["blank", "truncated"]])
        turns = [(draw.choice(roles), draw.choice(faults)) for _ in range(draw.randint(0, 25))]
        assert "".join(cheapest_edits(turns)) == plain_search(turns), turns


def test_edits_are_settled_while_turns_still_arrive():
    taken = 0

    def turns():
        nonlocal taken
        for i in range(100_000):
            taken += 1
            yield "ua"[i % 2], "blank" if i % 50 == 7 else None

    behind = [taken - i for i, edit in enumerate(cheapest_edits(turns())) if edit != "I"]
    assert len(behind) == 100_000 and max(behind) < 5000 and sum(b < 60 for b in behind) > 50_000


def test_turns_keep_their_texts_and_faults(spark):
    rows = [
        (1, 0, "system", "Be kind.", "", 0), (1, 1, "user", "Hi!", "", 0), (1, 1, "user", "Hi!", "", 0), (1, 3, "assistant", "Hello \n", "", 0),
        (2, None, None, None, None, None), (2, 5, "", "x.", None, None),
        (None, 1, "user", "No id?", None, None),
    ]
    edits = repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = sorted(edits.where("conv_id = 1").collect(), key=lambda r: r.position)
    assert [(r.edit, r.fault, r.turn, r.new_role, r.text) for r in found] == [
        ("K", None, 0, "system", "Be kind."),
        ("K", None, 1, "user", "Hi!"),
        ("D", "duplicate", 1, None, "Hi!"),
        ("K", "truncated", 3, "assistant", "Hello \n"),
    ]
    totals = {r.conv_id: tuple(r)[1:] for r in summary(edits).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert totals == {
        1: (1, 0, 1, 1, 1, 7, "KKDK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello \n")),
        2: (0, 1, 0, 0, 1, 8, "DD", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:No id?\nassistant:")),
    }


def test_an_empty_table_has_no_edits(spark):
    edits = repair(spark.createDataFrame([], SCHEMA))
    assert edits.collect() == summary(edits).collect() == []
