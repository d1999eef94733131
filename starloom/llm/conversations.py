"""Repairing the structure of chat conversations at the least cost.

A training conversation reads: perhaps a system turn, then user and assistant in turns,
ending with the assistant.  Turns may be kept, given another role, deleted, or inserted
empty.  The cheapest edits are a shortest path: one step for each turn, between the four
states in which a well-formed conversation can be.

The weight of a path is a single integer.  Its high digits hold the cost.  Below them each
turn has three octal digits for the letters of its edits, filled up with zeros, so the
smallest integer is the cheapest path, and of several the one whose letters come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import saved

LETTERS = "DIKR"  # delete, insert, keep, rerole: digits 1 to 4
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF = 1  # what a turn that stays costs if its text breaks off
BITS = 9  # of a turn's letters: two inserted turns at most, then the turn's own

EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the conversation ends with so far
KEPT = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
FINE, BLANK, DUPLICATE, TRUNCATED = "-bdt"  # the first fault of a turn; blank and duplicate turns have to go


def added(state: int) -> int:
    """The state after a user or assistant turn, whichever may come next."""
    return ASSISTANT if state == USER else USER


def weight(letters: str) -> tuple[int, int]:
    """The cost of ``letters`` and their digits."""
    return sum(COSTS[x] for x in letters), int("".join(str(LETTERS.index(x) + 1) for x in letters).ljust(BITS // 3, "0"), 8)


def steps(initial: str, fault: str) -> dict[tuple[int, int], tuple[int, int]]:
    """The cheapest way past a turn from each state to each other; more than two inserted turns never pay."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for start in range(4):
        state, inserted = start, ""
        for _ in range(3):
            ways = [("D", state)]
            if fault not in (BLANK, DUPLICATE):
                ways.append(("R", added(state)))
                if (initial, state) in KEPT:
                    ways.append(("K", KEPT[initial, state]))
            for letter, end in ways:
                cost, digits = weight(inserted + letter)
                way = cost + CUT_OFF * (fault == TRUNCATED and letter != "D"), digits
                best[start, end] = min(way, best.get((start, end), way))
            state, inserted = added(state), inserted + "I"
    return best


STEPS = {initial + fault: steps(initial, fault) for initial in "sua-" for fault in (FINE, BLANK, DUPLICATE, TRUNCATED)}
ENDS = {EMPTY: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}  # what completes a conversation


def cheapest_edits(turns: str, block: int = 256) -> tuple[int, str]:
    """The least cost of repairing ``turns`` and the letters of the edits.

    ``turns`` has two characters for each: the initial of its role (- if none of s, u and a) and its fault.

    No turn's letters begin with all the letters of another way past it, so two paths are
    told apart at the first turn where they differ.  That is why, after every ``block``
    turns, the digits of the four paths can make way for the rank of each: the integers
    stay short in a conversation of any length.
    """
    paths: list[tuple[int, int, Any]] = [(EMPTY, 0, None)]  # state, cost and letters, in the order of the letters
    for at in range(0, len(turns), 2 * block):
        part = [turns[i:i + 2] for i in range(at, min(at + 2 * block, len(turns)), 2)]
        width = BITS * len(part)
        values = {state: (cost << 2 | rank) << width for rank, (state, cost, _) in enumerate(paths)}
        for i, turn in enumerate(part, 1):
            after: dict[int, int] = {}
            for (start, end), (cost, digits) in STEPS[turn].items():
                if start in values:
                    value = values[start] + (cost << width + 2) + (digits << width - BITS * i)
                    after[end] = min(value, after.get(end, value))
            values = after
        ranked = sorted(values.items(), key=lambda x: x[1] & (4 << width) - 1)
        paths = [(state, value >> width + 2, (paths[value >> width & 3][2], f"{value & (1 << width) - 1:o}".zfill(width // 3)))
                 for state, value in ranked]
    cost, _, end, so_far = min((cost + weight(ENDS[state])[0], rank, ENDS[state], so_far)
                               for rank, (state, cost, so_far) in enumerate(paths))
    parts = []
    while so_far:
        so_far, digits = so_far
        parts.append(digits)
    octal = "".join(reversed(parts)).replace("0", "")
    return cost, octal.translate(str.maketrans("1234", LETTERS)) + end


def text_id() -> Column:
    """The conversation's id as text; that of the null id is empty, others begin with =."""
    return F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``_id``, their conversation as text, and ``_order``, by which its turns are sorted.

    Turns come by ``turn``, nulls first; those of one turn by role and text, of which the
    first characters and a digest stand for the whole.
    """
    turns = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    order = F.struct("turn", "role", F.substring("text", 1, 64).alias("start"), F.md5("text").alias("digest"))
    return turns.select(text_id().alias("_id"), order.alias("_order"), "role", "text")


def with_conversation(rows: DataFrame, kind: str) -> DataFrame:
    """``rows`` with ``conv_id`` of type ``kind`` in place of ``_id``."""
    known = F.when(F.col("_id") != "", F.expr("substring(_id, 2)")).cast(kind)
    return rows.select(known.alias("conv_id"), *[c for c in rows.columns if c != "_id"])


def together(rows: DataFrame) -> DataFrame:
    """The rows of each conversation in one partition, one after the other."""
    return rows.repartition("_id").sortWithinPartitions("_id", "_order")


def conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Iterator[pd.DataFrame]]]:
    """Each conversation with its rows, which come in several parts if batches end within it."""
    parts = (rows for batch in batches for _, rows in batch.groupby((batch["_id"] != batch["_id"].shift()).cumsum()))
    return groupby(parts, lambda rows: rows["_id"].iat[0])


def frames(rows: Iterator[tuple], columns: str, most_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """``rows`` as data frames of bounded size."""
    names, part, size = [c.split()[0] for c in columns.split(", ")], [], 0
    for row in rows:
        part.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size >= most_chars:
            yield pd.DataFrame(part, columns=names)
            part, size = [], 0
    yield pd.DataFrame(part, columns=names)


def find_edits(turns: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id``, its faults, and the ``cost`` and letters (``audit``) of its cheapest repair.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as an empty one.
    ``gaps`` is how many turn numbers are missing; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault, ``illegal`` counts neighbours whose roles can't follow each other.
    Repeated rows are duplicates.  Null ids make up one conversation.  An empty table has
    none.  Texts don't reach Python, and a turn takes two bytes there, so a conversation
    may hold very many turns and very long ones.
    """
    columns = ("_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
               "cost bigint, audit string")
    earlier = Window.partitionBy("_id", "_order.role", "_order.digest").orderBy("_order.turn")
    initial, last = F.col("initial"), F.col("last")
    fault = (F.when(last == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED))
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conv_id, parts in conversations(batches):
            kinds, first, latest, different = [], None, None, 0
            for rows in parts:
                kinds.append("".join(rows["kind"]))
                known = rows["turn"].dropna()
                if len(known):
                    different += known.nunique() - (known.iat[0] == latest)
                    latest = known.iat[-1]
                    first = known.iat[0] if first is None else first
            turns = "".join(kinds)
            gaps = int(latest - first) + 1 - different if different else 0
            roles, faults = turns[::2], turns[1::2]
            illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:]))
            yield (conv_id, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(turns))

    ends = in_order(turns).select("_id", "_order", F.substring("role", 1, 1).alias("initial"),
                                  F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1).alias("last"))
    rows = together(ends.withColumn("kind", kind).select("_id", "_order", "kind"))
    found = rows.select("_id", "_order.turn", "kind").mapInPandas(lambda batches: frames(summaries(batches), columns), columns)
    return with_conversation(found, turns.schema["conv_id"].dataType.simpleString())


def repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of every conversation after its ``edits``: conv_id, turn (from 0), role and text.

    ``edits`` comes from :func:`find_edits` over the same turns.  The rows of a conversation stand
    in order in one partition.  A conversation that lost all its turns has no rows.
    """
    columns = "_id string, turn bigint, role string, text string"
    names = {USER: "user", ASSISTANT: "assistant"}

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conv_id, parts in conversations(batches):
            rows = (row for part in parts for row in zip(part["role"], part["text"], part["audit"]))
            letters, state, turn = iter(next(rows)[2]), EMPTY, 0
            for letter in letters:
                role, text = "", ""
                if letter != "I":
                    role, text, _ = next(rows)
                if letter != "D":
                    state = KEPT[role[0], state] if letter == "K" else added(state)
                    yield conv_id, turn, role if letter == "K" else names[state], text
                    turn += 1

    # a conversation's edits have no place in its order, which puts them before its turns
    rows = in_order(turns).unionByName(edits.select(text_id().alias("_id"), "audit"), allowMissingColumns=True)
    found = together(rows).drop("_order").mapInPandas(lambda batches: frames(edited(batches), columns), columns)
    return with_conversation(found, turns.schema["conv_id"].dataType.simpleString())


def digests(repaired_turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the SHA-256 of all lines ``role:text`` of what :func:`repaired` returns."""
    columns = "_id string, repaired_sha256 string"

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for conv_id, parts in conversations(batches):
            digest, gap = hashlib.sha256(), ""
            for rows in parts:
                for role, text in zip(rows["role"], rows["text"]):
                    digest.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
            yield conv_id, digest.hexdigest()

    found = (repaired_turns.select(text_id().alias("_id"), "role", "text")
             .mapInPandas(lambda batches: frames(hashed(batches), columns), columns))
    return with_conversation(found, repaired_turns.schema["conv_id"].dataType.simpleString())


def repair_report(turns: DataFrame, every: DataFrame) -> DataFrame:
    """What :func:`find_edits` finds and the digest of the repaired turns, for each distinct ``conv_id`` of ``every``.

    Conversations without turns have zeros, no edits and the digest of an empty text.
    """
    edits = saved(find_edits(turns))
    found = edits.join(digests(repaired(turns, edits)).withColumnRenamed("conv_id", "_same"),
                       F.col("conv_id").eqNullSafe(F.col("_same")), "left").drop("_same")
    report = every.select(F.col("conv_id").alias("_every")).distinct().join(
        found, F.col("_every").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("_every", "conv_id")
    return report.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
