"""Repairing conversations: the cheapest edits that make their turns alternate.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Every turn can be kept, given the other speaker, or deleted, and empty
turns can be inserted; the cheapest such edits are wanted, and among equally cheap ones
those whose letters (D, I, K, R) come first.

While it is read, a conversation is in one of four states: nothing yet, or after a
system, user or assistant turn.  Following Hirschberg, the cost of reaching each state
from the front and the cost of finishing from it meet in the middle; the best state to
cross there is fixed, and both halves are solved the same way, so no table of choices is
kept.  Costs of a stretch of turns combine like those of a single turn.  A conversation
of any length is therefore cut into segments, each summed up by itself; the states at
their borders are found from these sums, and then every segment is solved on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursestats.workspace import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

FINE, TRUNCATED, BLANK, DUPLICATE = "fine", "truncated", "blank", "duplicate"
FAULTS = [FINE, TRUNCATED, BLANK, DUPLICATE]
# First letters of the three speakers; any other speaker cannot be kept.
SPEAKERS = "sua"
SPEAKER_NAMES = {"u": "user", "a": "assistant"}

# States, and where an inserted turn or one given its due speaker leads.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}

SEGMENT_ROWS = 65_536
# Solved segments of at most so many turns are remembered, up to so many of them.
REMEMBERED_TURNS = 16
REMEMBERED_SEGMENTS = 50_000
SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]

# For each state, the ways on: (next state, cost, order among ways of equal cost).
Step = list[list[tuple[int, int, object]]]


def _inserts(state: int) -> Iterator[tuple[int, str]]:
    """States that inserted turns reach from ``state``, with the edits."""
    for count in range(3):
        yield state, INSERT * count
        state = AFTER[DUE[state]]


def _cheapest(ways: list[tuple[int, int, object]]) -> list[tuple[int, int, object]]:
    best: dict[int, tuple[int, object]] = {}
    for state, cost, order in ways:
        best[state] = min(best.get(state, (cost, order)), (cost, order))
    return [(state, *way) for state, way in best.items()]


@cache
def turn_step(code: str) -> Step:
    """The ways to handle one turn, given by the code of its speaker and fault."""
    speaker, fault = divmod(ord(code) - ord("A"), len(FAULTS))
    speaker, extra = (SPEAKERS + "-")[speaker], TRUNCATED_COST * (FAULTS[fault] == TRUNCATED)
    step = []
    for first in range(4):
        ways = []
        for state, inserts in _inserts(first):
            paid = EDIT_COST[INSERT] * len(inserts)
            ways.append((state, paid + EDIT_COST[DELETE], inserts + DELETE))
            if FAULTS[fault] in (FINE, TRUNCATED):
                due = AFTER[DUE[state]]
                ways.append((due, paid + extra + EDIT_COST[REROLE], inserts + REROLE))
                if speaker == DUE[state] or (speaker == "s" and state == START):
                    ways.append((AFTER[speaker], paid + extra, inserts + KEEP))
        step.append(_cheapest(ways))
    return step


# A conversation ends empty or after an assistant turn; the end itself counts as one state.
END: Step = [
    _cheapest([(START, EDIT_COST[INSERT] * len(inserts), inserts) for state, inserts in _inserts(first)
               if state in (START, AFTER_ASSISTANT)])
    for first in range(4)]


def _forward(steps: list[Step], first: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state from ``first``, and the rank of its edits in letter order.

    Edits that lead to different states first differ at some letter, neither being the
    start of the other, so ranks settle every later comparison as well.
    """
    reached = {first: (0, 0)}
    for step in steps:
        best: dict[int, tuple[int, int, object]] = {}
        for state, (cost, rank) in reached.items():
            for target, extra, order in step[state]:
                way = (cost + extra, rank, order)
                if target not in best or way < best[target]:
                    best[target] = way
        ranked = sorted(best, key=lambda target: best[target][1:])
        reached = {target: (best[target][0], rank) for rank, target in enumerate(ranked)}
    return reached


def _backward(steps: list[Step], last: int) -> dict[int, int]:
    """Cost of getting from each state to ``last``."""
    left = {last: 0}
    for step in reversed(steps):
        costs = {}
        for state in range(4):
            ways = [extra + left[target] for target, extra, _ in step[state] if target in left]
            if ways:
                costs[state] = min(ways)
        left = costs
    return left


def crossed_states(steps: list[Step], first: int, last: int) -> list[int]:
    """The states before, between and after ``steps`` on the best way from ``first`` to ``last``."""
    if len(steps) == 1:
        return [first, last]
    middle = len(steps) // 2
    reached, left = _forward(steps[:middle], first), _backward(steps[middle:], last)
    crossing = min((cost + left[state], rank, state)
                   for state, (cost, rank) in reached.items() if state in left)[2]
    return crossed_states(steps[:middle], first, crossing) + crossed_states(
        steps[middle:], crossing, last)[1:]


def chosen_edits(steps: list[Step], first: int, last: int) -> list[str]:
    """The edits of each step on the best way from ``first`` to ``last``."""
    states = crossed_states(steps, first, last)
    return [next(order for target, _, order in step[a] if target == b)
            for step, a, b in zip(steps, states, states[1:])]


def _remember_short(solve):
    """``solve`` with its results kept for short segments, which come back all the time."""
    known = {}

    def remembered(codes: str, *borders):
        if len(codes) > REMEMBERED_TURNS:
            return solve(codes, *borders)
        if len(known) > REMEMBERED_SEGMENTS:
            known.clear()
        key = (codes, *borders)
        if key not in known:
            known[key] = solve(codes, *borders)
        return known[key]

    return remembered


@_remember_short
def _summed(codes: str) -> list[int]:
    """A segment as one step, flattened to (state, next state, cost, rank) quadruples."""
    steps = list(map(turn_step, codes))
    return [x for first in range(4) for target, (cost, rank) in _forward(steps, first).items()
            for x in (first, target, cost, rank)]


@_remember_short
def _solved(codes: str, first: int, last: int, tail: str) -> list[tuple[str, str, str]]:
    """(fault, edits, resulting speakers) of every turn of a segment."""
    edits = chosen_edits(list(map(turn_step, codes)), first, last)
    edits[-1] += tail
    solved, state = [], first
    for code, turn_edits in zip(codes, edits):
        speaker_number, fault = divmod(ord(code) - ord("A"), len(FAULTS))
        speakers = ""
        for edit in turn_edits:
            speaker = {KEEP: (SPEAKERS + "-")[speaker_number], DELETE: "-"}.get(edit, DUE[state])
            state = AFTER.get(speaker, state)
            speakers += speaker
        solved.append((FAULTS[fault], turn_edits, speakers))
    return solved


def _sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"conv_id": batch["conv_id"], "segment": batch["segment"],
                            "sums": list(map(_summed, batch["codes"]))})


def _find_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states at the borders of a conversation's segments, and the edits after its last turn."""
    for batch in batches:
        rows = []
        for conv_id, segments in zip(batch["conv_id"], batch["segments"]):
            steps = []
            for segment in segments:
                step: Step = [[], [], [], []]
                for first, target, cost, rank in zip(*[iter(segment["sums"])] * 4):
                    step[first].append((target, cost, rank))
                steps.append(step)
            states = crossed_states([*steps, END], START, START)
            for segment, first, last in zip(segments, states, states[1:]):
                rows.append((conv_id, segment["segment"], first, last, ""))
            rows[-1] = (*rows[-1][:4], END[states[-2]][0][2])
        yield pd.DataFrame(rows, columns=["conv_id", "segment", "first", "last", "tail"])


def _solve_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fault, edits and resulting speakers of every turn, segment by segment."""
    for batch in batches:
        rows = []
        for segment in batch.itertuples():
            turns = _solved(segment.codes, segment.first, segment.last, segment.tail)
            rows += [(no, *turn) for no, turn in enumerate(turns, segment.no)]
            if len(rows) > SEGMENT_ROWS:
                yield pd.DataFrame(rows, columns=["no", "fault", "edits", "speakers"])
                rows = []
        yield pd.DataFrame(rows, columns=["no", "fault", "edits", "speakers"])


def _turn_code(role: Column, fault: Column) -> Column:
    speaker = F.instr(F.lit(SPEAKERS), F.left(role, F.lit(1)))
    speaker = F.when((role == "") | (speaker == 0), len(SPEAKERS)).otherwise(speaker - 1)
    number = speaker * len(FAULTS) + F.array_position(F.array(*map(F.lit, FAULTS)), fault) - 1
    return F.char(number + ord("A"))


def find_repairs(conversations: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Every turn of ``conversations`` with its fault and the edits that repair the whole.

    Turns are rows (conv_id, turn, role, text), in the order of turn (NULL first), role
    and text.  The result has these columns and ``no``, ascending in that order; ``fault``,
    the first that applies of blank, duplicate (an earlier turn has the same role and text)
    and truncated (no sentence end), else fine; ``edits``, the letters of what happens at
    the turn, inserts before or (after the last turn) behind it included; and ``speakers``,
    the first letter of the role that each edit results in ('-' for a deletion).

    A NULL role or text counts as one space.  Rows without a conv_id are left out, and
    an empty table gives an empty result.  Only single letters per turn are gathered
    per segment; texts stay in their rows.
    """
    space = F.lit(" ")
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    turns = stored(
        turns.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("no", F.monotonically_increasing_id()))
    firsts = (turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("no").alias("no"))
              .select("no", F.lit(True).alias("is_first")))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(~F.col("last").isin(SENTENCE_ENDS), TRUNCATED).otherwise(FINE))
    coded = (turns.select("no", "conv_id", F.left("role", F.lit(1)).alias("role"), last.alias("last"))
             .join(firsts, "no", "left")
             .select("no", "conv_id", F.floor(F.col("no") / segment_rows).alias("segment"),
                     _turn_code(F.col("role"), fault).alias("code")))
    segments = stored(
        coded.groupBy("conv_id", "segment")
        .agg(F.array_sort(F.collect_list(F.struct("no", "code"))).alias("turns"))
        .select("conv_id", "segment", F.col("turns")[0]["no"].alias("no"),
                F.array_join("turns.code", "").alias("codes")))
    borders = (
        segments.mapInPandas(_sum_up, "conv_id long, segment long, sums array<long>")
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "sums"))).alias("segments"))
        .mapInPandas(_find_borders, "conv_id long, segment long, first int, last int, tail string"))
    solved = segments.join(borders, ["conv_id", "segment"]).mapInPandas(
        _solve_segments, "no long, fault string, edits string, speakers string")
    return turns.join(solved, "no").select(*turns.columns, "fault", "edits", "speakers")


def _repaired(row) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that one turn's edits leave."""
    for edit, speaker in zip(row.edits, row.speakers):
        if edit != DELETE:
            yield (row.role if edit == KEEP else SPEAKER_NAMES[speaker],
                   "" if edit == INSERT else row.text)


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, no, part, role and text, in the order of no and part.

    ``repairs`` is the result of ``find_repairs``; ``turn`` is that of the row where the
    edit happened, so an inserted turn has the number of its neighbour.
    """

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row.conv_id, row.no, part, role, text) for row in batch.itertuples()
                    for part, (role, text) in enumerate(_repaired(row))]
            yield pd.DataFrame(rows, columns=["conv_id", "no", "part", "role", "text"])

    return repairs.mapInPandas(rebuild, "conv_id long, no long, part int, role string, text string")


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each conversation from its turns in order, holding one turn at a time."""
    columns = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    current, counts, audit, digest = None, {}, [], None

    def summary() -> tuple:
        span = counts["last"] - counts["first"] + 1 - counts["turns"] if counts["turns"] else 0
        return (current, span, *(counts[c] for c in columns[2:7]), "".join(audit), digest.hexdigest())

    for batch in batches:
        rows = []
        for row in batch.itertuples():
            if row.conv_id != current:
                if current is not None:
                    rows.append(summary())
                current, audit, digest = row.conv_id, [], hashlib.sha256()
                counts = dict.fromkeys([*FAULTS, "illegal", "cost", "turns"], 0)
                before, joint = None, b""
            counts[row.fault] += 1
            if not pd.isna(row.turn) and (not counts["turns"] or row.turn != counts["last"]):
                counts["turns"] += 1
                counts["last"] = int(row.turn)
                counts.setdefault("first", int(row.turn))
            if before is not None:
                counts["illegal"] += before + row.role[:1] not in ("su", "ua", "au")
            before = row.role[:1]
            audit.append(row.edits)
            counts["cost"] += sum(map(EDIT_COST.get, row.edits))
            if row.fault == TRUNCATED and DELETE not in row.edits:
                counts["cost"] += TRUNCATED_COST
            for role, text in _repaired(row):
                digest.update(joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                joint = b"\n"
        yield pd.DataFrame(rows, columns=columns)
    if current is not None:
        yield pd.DataFrame([summary()], columns=columns)


def summarise_repairs(repairs: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its gaps, faults, cost of repair, edits and a checksum of the result.

    ``gaps`` counts the numbers missing between the first and last turn, ``illegal`` the
    neighbours whose roles may not follow each other.  ``audit`` joins the letters of all
    edits; ``repaired_sha256`` covers the repaired turns as lines of ``role:text``.  With
    ``conversation_ids`` (conv_id), these conversations are reported, those without a turn
    with zeros and the checksum of nothing.
    """
    found = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "no").mapInPandas(
        _summarise, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                    "cost long, audit string, repaired_sha256 string")
    if conversation_ids is None:
        return found
    ids = conversation_ids.select(F.col("conv_id").cast("long")).distinct()
    return ids.join(found, "conv_id", "left").select("conv_id", *[
        F.coalesce(name, F.lit(
            0 if kind == "bigint" else hashlib.sha256().hexdigest() if name == "repaired_sha256" else "")).alias(name)
        for name, kind in found.dtypes[1:]])
