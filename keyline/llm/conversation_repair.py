"""Cheapest repair of damaged conversations by depth-first branch and bound.

A repaired conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. Turns are kept, given another role or
deleted, and empty turns are inserted; each edit has a cost. The search walks the
turns with an explicit stack. A branch ends where its cost plus the least that the
remaining turns can cost does not beat the best repair found so far, or where an
earlier branch reached the same place no worse.

A row's place in the pattern depends only on what was kept before it, so a long
conversation is searched in blocks: the best way into each of the four places at
the end of one block is where the next block starts. That is exact and takes time
in proportion to the conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLOCK_TURNS = 16
USER, ASSISTANT = "user", "assistant"
#: Places in the pattern: nothing kept yet, after the system, a user or an assistant turn.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: What may follow at each place, by role initial.
NEXT = ({"s": SYSTEM, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
#: The role of an inserted or changed turn, by the place it leads to.
ROLES = {ASKED: USER, ANSWERED: ASSISTANT}
#: The place after the one user or assistant turn that fits.
FITTING = (ASKED, ASKED, ANSWERED, ASKED)
#: White space as a regular expression class body.
SPACE = "\\x20\\x09-\\x0D"
REPORT = ("conv_id bigint, turns bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string")

#: A turn as the search sees it: the role's initial, whether it must go, whether its text is cut off.
Turn = tuple[str, bool, bool]
#: For each place reached: the least cost and, of the edits that cost so much, the least in ASCII order.
Ways = dict[int, tuple[int, str]]


def search_block(turns: list[Turn], entries: Ways, last: bool) -> Ways:
    """The best way from ``entries`` through ``turns`` to each place, or to a finished conversation if ``last``.

    ``last`` allows inserts behind the final turn and gives one way, under ``START``.
    """
    least = [0]
    for _, gone, cut in reversed(turns):
        least.append(least[-1] + (DELETE if gone else CUT_OFF if cut else 0))
    least.reverse()
    found: Ways = {}
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, place, cost, edits) for place, (cost, edits) in sorted(entries.items(), key=lambda e: e[1], reverse=True)]
    fresh = START in entries
    opened = SYSTEM in entries or (fresh and any(initial == "s" and not gone for initial, gone, _ in turns))
    goals = 1 if last else 2 + fresh + opened
    while stack:
        at, place, cost, edits = stack.pop()
        if len(found) == goals and cost + least[at] > max(way[0] for way in found.values()):
            continue
        known = reached.get((at, place))
        if known and known <= (cost, edits):
            continue
        reached[at, place] = cost, edits
        if at == len(turns):
            if not last or place in (START, ANSWERED):
                goal = START if last else place
                if goal not in found or (cost, edits) < found[goal]:
                    found[goal] = cost, edits
            if last and place in (SYSTEM, ASKED):
                stack.append((at, FITTING[place], cost + INSERT, edits + "I"))
            continue
        initial, gone, cut = turns[at]
        extra = CUT_OFF if cut else 0
        # The cheapest edit goes on the stack last and so is tried first.
        branches = [(at + 1, place, cost + DELETE, edits + "D")]
        if not gone:
            branches += [(at, FITTING[place], cost + INSERT, edits + "I"), (at + 1, FITTING[place], cost + REROLE + extra, edits + "R")]
            if initial in NEXT[place]:
                branches.append((at + 1, NEXT[place][initial], cost + extra, edits + "K"))
        stack += branches
    return found


def cheapest_edits(turns: Iterable[Turn]) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair: K keeps, R gives another role, D deletes, I inserts an empty turn."""
    ways: Ways = {START: (0, "")}
    settled, block = [], []
    for turn in turns:
        if len(block) == BLOCK_TURNS:
            ways, block = search_block(block, ways, last=False), []
            # What all ways share is settled; only the rest is carried on and compared.
            shared = len(commonprefix([edits for _, edits in ways.values()]))
            settled.append(next(iter(ways.values()))[1][:shared])
            ways = {place: (cost, edits[shared:]) for place, (cost, edits) in ways.items()}
        block.append(turn)
    cost, edits = search_block(block, ways, last=True)[START]
    return cost, "".join(settled) + edits


def _in_order(messages: DataFrame) -> DataFrame:
    """Messages with what orders them: turn (nulls first), role, the text's first 32 characters, its MD5."""
    text = F.coalesce("text", F.lit(""))
    return messages.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
                           F.substring(text, 1, 32).alias("head"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


ORDER = ["turn", "role", "head", "digest"]  # Spark sorts nulls first


def repair_reports(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of the cheapest repair and its edits (``REPORT``).

    ``messages`` has conv_id, turn, role and text; other columns are not read. A
    turn's first fault counts: blank text, a copy of an earlier role and text,
    or a text whose last character is not one of ``.!?``. ``gaps`` are numbers
    missing between the lowest and the highest turn, ``illegal`` neighbouring roles
    that the pattern does not allow. Turns with one number are ordered by role and
    text. Null roles and texts count as empty, a null conv_id as one conversation.
    No messages give no rows.
    """
    rows = _in_order(messages)
    cut = ~F.col("text").rlike(f"[.!?][{SPACE}]*\\z")
    judged = rows.select("conv_id", *ORDER, (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"), cut.alias("cut")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    judged = (judged.withColumn("copy", F.row_number().over(copies) > 1).sortWithinPartitions("conv_id", *ORDER)
              .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "blank", "copy", "cut"))

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        done = []
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            report = Faults()
            cost, edits = cheapest_edits(map(report.add, turns))
            done.append((conv_id, *report.counts(), cost, edits))
            if len(done) == 10_000:
                yield _batch(done)
                done = []
        yield _batch(done)

    return judged.mapInArrow(reports, REPORT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in REPORT.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "audit" else pa.int64()) for c, n in zip(columns, names, strict=True)], names)


class Faults:
    """Counts one conversation's faults while its turns pass by."""

    def __init__(self):
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.lowest = self.highest = self.before = None

    def add(self, row: tuple) -> Turn:
        _, turn, initial, blank, copy, cut = row
        self.turns += 1
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest, self.numbers = turn, self.numbers + 1
        if blank:
            self.blank += 1
        elif copy:
            self.duplicate += 1
        elif cut:
            self.truncated += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        return initial, blank or copy, cut

    def counts(self) -> tuple[int, ...]:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        return self.turns, gaps, self.blank, self.duplicate, self.truncated, self.illegal


def repaired_messages(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """The messages after the edits in ``reports``: (conv_id, position from 0, role, text).

    A conversation's messages lie in one partition, in order. They stream past, so
    a conversation of any length needs the memory of its edits only.
    """
    edits = reports.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("head"),
                           F.lit(b"").alias("digest"), F.col("audit").alias("text"), F.lit(0).alias("part"))
    rows = edits.unionByName(_in_order(messages).withColumn("part", F.lit(1))).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "part", *ORDER).select("conv_id", "part", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, place, position = None, "", 0, START, 0
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal position
            out.append((conv_id, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, place
            while edits[at : at + 1] == "I":
                at, place = at + 1, FITTING[place]
                put(ROLES[place], "")

        for batch in batches:
            for row_id, part, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part == 0:
                    insert()
                    conv_id, edits, at, place, position = row_id, text, 0, START, 0
                    continue
                insert()
                edit, at = edits[at], at + 1
                if edit == "K":
                    place = NEXT[place][role[:1]]
                    put(role, text)
                elif edit == "R":
                    place = FITTING[place]
                    put(ROLES[place], text)
            yield _messages(out)
            out.clear()
        insert()
        yield _messages(out)

    return rows.mapInArrow(repair, "conv_id bigint, position bigint, role string, text string")


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = {"conv_id": pa.int64(), "position": pa.int64(), "role": pa.string(), "text": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], list(kinds))


def message_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over each conversation's ``role:text`` lines, joined by line ends.

    ``repaired`` is as ``repaired_messages`` returns it: a conversation's messages
    follow each other within one partition.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        done = []
        for conv_id, messages in groupby(rows, key=lambda row: row[0]):
            digest, end = hashlib.sha256(), b""
            for _, role, text in messages:
                digest.update(end + f"{role}:{text}".encode())
                end = b"\n"
            done.append((conv_id, digest.hexdigest()))
        ids, values = zip(*done, strict=True) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.string())], ["conv_id", "sha256"])

    return repaired.select("conv_id", "role", "text").mapInArrow(digests, "conv_id bigint, sha256 string")
