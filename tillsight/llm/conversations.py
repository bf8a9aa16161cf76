"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given the other speaker's role, deleted,
or inserted with an empty text; ``COSTS`` says what each costs. Blank turns and
repetitions must go. A turn that stops before the end of its sentence may stay
for an extra cost.

1. Spark marks each turn's first fault; only these marks, not the texts, are
   sorted by conversation.
2. For each conversation a depth-first branch-and-bound search finds the
   cheapest edits, the first in ASCII order among equal ones. What the rest
   of a conversation costs at least is worked out beforehand for each place
   and last speaker, and no place is entered twice at the same or a higher
   cost. So the search takes time and memory in proportion to the turns.
3. Sorted turns are edited as they stream by, each after the edits of its
   conversation. No conversation's texts are ever held together, however long.

Turns of a conversation are ordered by number, those without one first, then by
role and by a hash of their text.

Defined results: a null text is blank; a null role is no speaker's; rows without
a conversation id form one conversation; other columns are left out.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.storage import stored

#: Cost of each edit: delete, insert, keep, change the role.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF_COST = 5

#: Marks of a turn: its speaker, and one fault at most. Of equal turns, the
#: repetition has the higher mark and so comes later.
OTHER, USER, ASSISTANT, SYSTEM = range(4)
CUT_OFF, BLANK, REPEATED = 4, 8, 16

#: Who spoke last: nobody yet, or one of the speakers above.
NOBODY = 0
#: The speaker that an inserted turn or a changed role gives after each other one.
NEXT = {NOBODY: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ENDS = (NOBODY, ASSISTANT)
NEVER = 1 << 30

_NOT_WHITE = r"[^\x20\x09-\x0D]"


def _after(last: int, mark: int, edit: str) -> tuple[int, int] | None:
    """(speaker, cost) once an edit is made to a turn, or None if it can't be."""
    if edit == "D":
        return last, COSTS["D"]
    if mark & (BLANK | REPEATED):
        return None
    speaker = NEXT[last]
    if edit == "K":
        if mark & 3 == SYSTEM and last == NOBODY:
            speaker = SYSTEM
        elif mark & 3 != speaker:
            return None
    return speaker, COSTS[edit] + (CUT_OFF_COST if mark & CUT_OFF else 0)


#: Every edit of a turn in ASCII order, by last speaker and mark.
_CHOICES = {(last, mark): [(edit, *after) for edit in "DKR"
                           if (after := _after(last, mark, edit)) is not None]
            for last in NEXT for mark in range(32)}


def least_costs(marks: bytes) -> array:
    """At 4 * place + last speaker: the least cost of the turns from a place on."""
    costs = array("q", bytes(32 * (len(marks) + 1)))
    rest = [0 if last in ENDS else NEVER for last in range(4)]
    for place in range(len(marks), -1, -1):
        if place < len(marks):
            rest = [min(cost + rest[speaker] for _, speaker, cost in _CHOICES[last, marks[place]])
                    for last in range(4)]
        for _ in range(2):  # a third inserted turn only repeats the first
            rest = [min(rest[last], COSTS["I"] + rest[NEXT[last]]) for last in range(4)]
        costs[4 * place:4 * place + 4] = array("q", rest)
    return costs


def cheapest_edits(marks: bytes) -> tuple[int, str]:
    """(cost, edits) that make a conversation sound, the first in ASCII order
    among the cheapest."""
    bounds = least_costs(marks)
    best_cost, best = bounds[NOBODY], None  # some edits cost no more than the bound
    reached: dict[int, int] = {}
    path = bytearray()
    stack = [(0, NOBODY, 0, 0, "")]  # place, last speaker, cost, edits before the last, last edit
    while stack:
        place, last, cost, before, edit = stack.pop()
        node = 4 * place + last
        # Edits are tried in ASCII order: at equal cost, who came first is better.
        if cost + bounds[node] > best_cost or reached.get(node, NEVER) <= cost:
            continue
        reached[node] = cost
        del path[before:]
        path += edit.encode()
        if place == len(marks) and last in ENDS:
            found = path.decode()
            if best is None or (cost, found) < (best_cost, best):
                best_cost, best = cost, found
            continue
        choices = [("I", place, NEXT[last], COSTS["I"])]
        if place < len(marks):
            choices += [(e, place + 1, speaker, c) for e, speaker, c in _CHOICES[last, marks[place]]]
        stack += [(to, speaker, cost + c, len(path), e)
                  for e, to, speaker, c in sorted(choices, reverse=True)]
    return best_cost, best


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in a defined order, with the bits of their marks."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    speaker = F.when(role.startswith("u"), USER).when(role.startswith("a"), ASSISTANT).when(
        role.startswith("s"), SYSTEM).otherwise(OTHER)
    fault = F.when(~text.rlike(_NOT_WHITE), BLANK).when(
        ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(0)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.unhex(F.sha2(text, 256)).alias("text_hash"),
                        (speaker + fault).alias("mark"), text.alias("text"))


ORDER = ["turn", "role", "text_hash"]


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    """Rows of a conversation together in one partition, sorted."""
    return rows.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order))


def diagnose(turns: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers (gaps), turns by
    first fault, neighbouring turns whose speakers can't follow each other, and
    the cost and initials of the cheapest edits."""
    same = Window.partitionBy("conv_id", "role", "text_hash").orderBy("turn")
    marked = _marked(turns).drop("text").withColumn("mark", F.when(
        (F.row_number().over(same) > 1) & (F.col("mark").bitwiseAND(BLANK) == 0),
        F.col("mark").bitwiseAND(3) + REPEATED).otherwise(F.col("mark")))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    follows = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

    def told(conv: object, marks: bytearray, first: int | None, last: int | None, seen: int) -> tuple:
        speakers = [m & 3 for m in marks]
        gaps = last - first + 1 - seen if seen else 0
        cost, audit = cheapest_edits(bytes(marks))
        return (conv, gaps, *(sum(1 for m in marks if m & fault) for fault in (
            BLANK, REPEATED, CUT_OFF)), sum(1 for p in zip(speakers, speakers[1:]) if p not in follows),
            cost, audit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, marks, first, last, seen, kind = None, bytearray(), None, None, 0, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for own, turn, mark in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "mark"))):
                if own != conv and marks:
                    done.append(told(conv, marks, first, last, seen))
                    marks, first, last, seen = bytearray(), None, None, 0
                conv = own
                marks.append(mark)
                if turn is not None and turn != last:
                    first, last, seen = turn if first is None else first, turn, seen + 1
            yield table(done, kind)
        if marks:
            yield table([told(conv, marks, first, last, seen)], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 8
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:7]),
             pa.array(columns[7], pa.string())], ["conv_id", *names, "audit"])

    return _by_conversation(marked, *ORDER, "mark").select("conv_id", "turn", "mark").mapInArrow(
        run, T.StructType([turns.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in names),
                           T.StructField("audit", T.StringType())]))


def repair(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """(conv_id, edit, role, text) of the repaired conversations. The turns of
    one follow each other in one partition, in order."""
    edits = diagnosed.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.lit(None).cast("binary").alias("text_hash"), F.col("audit").alias("text"),
        F.lit(0).alias("kind"))
    names = {USER: "user", ASSISTANT: "assistant"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last = "", 0, NOBODY
        for batch in batches:
            rows = []

            def insert() -> None:
                nonlocal at, last
                while audit[at:at + 1] == "I":
                    at, last = at + 1, NEXT[last]
                    rows.append((conv, "I", names[last], ""))

            for conv, kind, role, text in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "kind", "role", "text"))):
                if kind == 0:
                    audit, at, last = text, 0, NOBODY
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        last = SYSTEM if edit == "K" and role.startswith("s") else NEXT[last]
                        rows.append((conv, edit, role if edit == "K" else names[last], text))
                insert()
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("conv_id").type),
                 *(pa.array(c, pa.string()) for c in columns[1:])], ["conv_id", "edit", "role", "text"])

    rows = _marked(turns).drop("mark").withColumn("kind", F.lit(1)).unionByName(edits)
    return _by_conversation(rows, "kind", *ORDER).select("conv_id", "kind", "role", "text").mapInArrow(
        run, T.StructType([turns.schema["conv_id"], *(T.StructField(n, T.StringType()) for n in (
            "edit", "role", "text"))]))


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each conversation that ``repair``
    has put in order, as lines of role and text. Turns are read one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        conv, digest, kind = None, None, None

        def row(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done)) or [(), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), pa.array(columns[1], pa.string())],
                ["conv_id", "repaired_sha256"])

        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for own, role, text in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "role", "text"))):
                if digest is not None and own == conv:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = own, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield row(done)
        if digest is not None:
            yield row([(conv, digest.hexdigest())])

    return repaired.mapInArrow(run, T.StructType([
        repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))


def report(turns: DataFrame) -> DataFrame:
    """What ``diagnose`` tells of every conversation, with the repaired one's digest."""
    found = stored(diagnose(turns), "conversation-edits")
    left = digests(repair(turns, found)).withColumnRenamed("conv_id", "_conv")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return found.join(left, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop(
        "_conv").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
