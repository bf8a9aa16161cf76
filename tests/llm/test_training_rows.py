"""Packing, conversation repair and hard negatives against brute force. All
rows are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import bpe, conversations, hard_negatives, packing


# --- packing -----------------------------------------------------------------

def test_first_fit_takes_the_first_sequence_with_room():
    rng = random.Random(3)
    lengths = sorted((rng.randint(1, 1023) for _ in range(500)), reverse=True)
    room, expected = [], []
    for length in lengths:
        at = next((k for k, free in enumerate(room) if free >= length), len(room))
        if at == len(room):
            room.append(1024)
        room[at] -= length
        expected.append(at)
    assert packing.first_fit(lengths, 1024) == expected


def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def test_sequences_hold_every_token_once_with_little_padding(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["über", "the", "42", "don't", "漢字", "\n\n", "x" * 30, "<|endoftext|>"],
                                  k=rng.choice([0, 3, 50, 400, 900]))) for _ in range(300)]
    texts += [None, "", "  \t ", "word " * 9000, texts[4], "a  b \n c"]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7]), (2 ** 60 + 1, "large id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"piece": F.lit("x"), "start": F.lit(1)})
    ranks = bpe.load("byte_bpe_50k.tiktoken")
    packed = packing.pack(docs, ranks, 0, group=100).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for p in packed:
        assert len(p.tokens) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, p.length, p.doc_tokens, p.tokens))
    padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
        padding += 0 if at & (at - 1) == 0 else 1024 - at
    assert padding < 0.02 * sum(p.length for p in packed)

    own = tokenizer()
    for doc_id, text in rows:
        if doc_id == 7:  # twice in the table
            assert sum(n for _, n, _, _ in documents[7]) == 2 * documents[7][0][2]
            continue
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        pieces = sorted(documents[doc_id])
        assert b"".join(tokens for *_, tokens in pieces) == ids
        assert {total for _, _, total, _ in pieces} == {len(ids) // 4}
        assert [start for start, *_ in pieces] == [0, *itertools.accumulate(
            n for _, n, _, _ in pieces)][:-1]


def test_no_documents_give_no_sequences(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, bpe.load("byte_bpe_50k.tiktoken"), 0).count() == 0


# --- conversations -----------------------------------------------------------

def faults(turns: list[tuple]) -> list[str | None]:
    """The first fault of each (role, text), word for word as documented."""
    seen, found = set(), []
    for role, text in turns:
        body = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not body else "duplicate" if (role, text) in seen
                     else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def brute_repair(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Cheapest edits by best-first search over whole edit strings."""
    marks = faults(turns)
    queue = [(0, "", 0, ())]
    done = set()
    while True:
        cost, audit, at, result = heapq.heappop(queue)
        roles = "".join(r[:1] for r, _ in result)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, list(result)
        if not re.fullmatch(r"s?(ua)*u?", roles) or (key := (at, roles[-1:])) in done:
            continue
        done.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, (*result, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, result))
            if marks[at] in (None, "truncated"):
                more = 5 if marks[at] else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*result, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + more, audit + "R", at + 1, (*result, (new, text))))


def random_turns(rng: random.Random, n: int) -> list[tuple]:
    return [(rng.choice(["user", "assistant", "assistant", "system", "tool"]),
             rng.choice(["Yes.", "No!", "cut off", " ", "Why? \n", f"Turn {k}.", f"Turn {k}?"]))
            for k in range(n)]


def test_repair_equals_an_exhaustive_search(spark):
    rng = random.Random(11)
    talks = {k: random_turns(rng, rng.randint(1, 9)) for k in range(400)}
    rows = [(conv, 2 * turn, role, text) for conv, turns in talks.items()
            for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn(
        "mark", F.lit("taken"))
    found = {r.conv_id: r for r in conversations.report(turns).collect()}
    assert len(found) == len(talks)
    for conv, own in talks.items():
        cost, audit, result = brute_repair(own)
        marks, initials = faults(own), [r[0] for r, _ in own]
        text = "\n".join(f"{role}:{said}" for role, said in result)
        assert found[conv][1:] == (
            len(own) - 1, marks.count("blank"), marks.count("duplicate"), marks.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256(text.encode()).hexdigest()), own


def test_odd_turns_have_a_defined_repair(spark):
    rows = [(1, None, None, "Hello."), (1, None, "user", None), (1, 3, "assistant", "Hi."),
            (None, 1, "user", "Anyone?"), (None, 2, "assistant", "No."), (2, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = conversations.diagnose(turns)
    assert {(r.conv_id, r.gaps, r.cost, r.audit) for r in edits.collect()} == {
        (1, 0, 3, "RDK"), (None, 0, 0, "KK"), (2, 0, 2, "D")}
    repaired = conversations.repair(turns, edits).collect()
    assert [tuple(r) for r in repaired if r.conv_id == 1] == [
        (1, "R", "user", "Hello."), (1, "K", "assistant", "Hi.")]
    assert conversations.report(turns.where("false")).count() == 0


def test_a_conversation_of_many_turns_is_searched_in_proportion():
    rng = random.Random(1)
    marks = bytes(rng.choice([1, 2, 5, 6, 8, 17]) for _ in range(100_000))
    cost, audit = conversations.cheapest_edits(marks)
    assert cost == conversations.least_costs(marks)[0] and len(audit) >= len(marks)


# --- hard negatives ----------------------------------------------------------

def brute_negatives(rows: list[tuple], every: int) -> list[tuple]:
    usable = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
              if label is not None and v is not None and all(
                  x is not None and np.isfinite(x) for x in v)}
    found = []
    for anchor in (i for i in usable if i % every == 0):
        label, own = usable[anchor]
        scored = sorted((-int(own @ v), i, other == label) for i, (other, v) in usable.items()
                        if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            window = [(i, -s) for s, i, alike in scored
                      if not alike and 80 * -score <= 100 * -s <= 100 * -score][:5]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("coarse", [False, True])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, coarse):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(3, 12))
    rows = []
    for i in range(700):
        vector = centres[i % 3] + rng.normal(size=12)
        if coarse:  # few different values, so that scores tie often
            vector = np.round(vector) / 4
        rows.append((i, int(rng.integers(0, 4)), vector.tolist()))
    rows[10] = (10, None, rows[10][2])
    rows[20] = (20, 1, None)
    rows[30] = (30, 1, [None, *rows[30][2][1:]])
    rows[40] = (40, 1, [float("nan"), *rows[40][2][1:]])
    rows[50] = (50, 1, [float("inf"), *rows[50][2][1:]])
    docs = spark.createDataFrame([*rows, rows[60], (None, 1, rows[1][2])],
                                 "id long, label int, vector array<double>").withColumn(
        "anchor", F.lit("taken"))
    mined = hard_negatives.mine(docs.repartition(5), F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in mined.collect()) == brute_negatives(rows, 10)


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
