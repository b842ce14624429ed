"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from coursestats.llm import conversations

SOUND = re.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string"


def fault_of(turn, earlier):
    end = turn[2].strip(" \t\n\x0b\x0c\r")[-1:]
    return ("blank" if not end else "duplicate" if turn[1:] in earlier
            else "truncated" if end not in ".!?" else "fine")


def best_repair(turns):
    """(cost, audit, lines) of the cheapest repair with up to two inserts at every place."""
    faults = [fault_of(t, [e[1:] for e in turns[:i]]) for i, t in enumerate(turns)]
    found = [(0, "", ())]
    for i in range(len(turns) + 1):
        for _ in range(2):
            found = list({*found, *((c + 3, a + "I", (*lines, (who, "")))
                                    for c, a, lines in found for who in ("user", "assistant"))})
        if i == len(turns):
            break
        (_, role, text), extra = turns[i], 3 * (faults[i] == "truncated")
        after = [(c + 4, a + "D", lines) for c, a, lines in found]
        if faults[i] in ("fine", "truncated"):
            after += [(c + extra, a + "K", (*lines, (role, text))) for c, a, lines in found]
            after += [(c + extra + 3, a + "R", (*lines, (who, text)))
                      for c, a, lines in found for who in ("user", "assistant")]
        # Beginnings that no ending can make sound are dropped.
        found = [x for x in after if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in x[2]))
                 and x[0] <= 4 * len(turns)]
    sound = [x for x in found if SOUND.fullmatch("".join(r[:1] for r, _ in x[2]))]
    return min(sound, key=lambda x: x[:2])


@pytest.mark.parametrize("segment_rows", [2, 65_536])
def test_repairs_match_trying_everything(spark, segment_rows):
    """Made-up turns, with odd roles, blanks, repeats and cut endings."""
    rng, rows = random.Random(3), []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv_id, turn + turn // 3, rng.choice(["user", "assistant", "user", "assistant", "system", "", "bot"]),
                         rng.choice(["Yes.", "No!", "Well", "Fine? \n", " \t", "", "So."])))
    got = {r.conv_id: r for r in conversations.summarise_repairs(
        conversations.find_repairs(spark.createDataFrame(rows, COLUMNS), segment_rows)).collect()}
    for conv_id in range(60):
        turns = [r[1:] for r in rows if r[0] == conv_id]
        cost, audit, lines = best_repair(turns)
        faults = [fault_of(t, [e[1:] for e in turns[:i]]) for i, t in enumerate(turns)]
        joints = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        row = got[conv_id]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, digest), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ["blank", "duplicate", "truncated"]))
        assert row.illegal == sum(j not in ("su", "ua", "au") for j in joints)
        assert row.gaps == turns[-1][0] + 1 - len(turns)


def test_long_conversation_is_cut_into_segments_without_a_trace(spark):
    rows = [(1, i, ["user", "assistant", "assistant"][i % 3], f"Turn {i}.") for i in range(3000)]
    turns = spark.createDataFrame(rows, COLUMNS)
    few, many = (conversations.summarise_repairs(conversations.find_repairs(turns, n)).first() for n in (65_536, 70))
    assert few == many and few.cost == 3000


def test_odd_rows_and_repaired_turns(spark):
    """NULLs count as a space, rows without an id are left out, and an id without turns is reported."""
    rows = [(1, None, "assistant", "Late."), (1, 5, None, None), (1, 5, "user", "Hi."), (None, 1, "user", "x"),
            (2, None, "user", None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS + ", fault string")
    repairs = conversations.find_repairs(turns)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] for r in conversations.summarise_repairs(repairs, ids).collect()}
    assert got == {1: (0, 1, 0, 0, 2, 10, "IKDKI"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 0, "")}
    left = conversations.repaired_turns(repairs).orderBy("conv_id", "no", "part").collect()
    assert [(r.conv_id, r.role, r.text) for r in left] == [
        (1, "user", ""), (1, "assistant", "Late."), (1, "user", "Hi."), (1, "assistant", "")]
    assert conversations.summarise_repairs(conversations.find_repairs(turns.limit(0))).count() == 0
