"""Operators that compare documents with each other or with lists, against brute
force on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillsight.llm import (decontamination, language, language_model, licenses, near_duplicates,
                           url_filter)
from tillsight.llm.components import connected_components


def prose(n: int, seed: int, kind: str = "w") -> list[str]:
    rng = random.Random(seed)
    return [f"{kind}{rng.randrange(5000)}" for _ in range(n)]


def edited(words: list[str], edits: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
    return words


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes, links) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_groups_of_near_copies(spark):
    texts = []
    for base in range(6):  # groups around the threshold, some chained
        words = prose(120, base)
        texts += [" ".join(edited(words, k % 5, 100 * base + k)) for k in range(12)]
    shared = prose(60, 77)  # a passage that many otherwise different texts hold
    texts += [" ".join([*shared, *prose(60 + k, 200 + k)]) for k in range(30)]
    texts += [None, "", "one two", "ONE two", "  ", texts[0], texts[0].upper()]
    docs = spark.createDataFrame(
        [*enumerate(texts), (0, texts[0]), (None, texts[0])], "doc_id long, text string"
    ).selectExpr("*", "'x' AS node", "1 AS band")
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and
             100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = components(range(len(texts)), links)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert (r.component_id, r.n_shingles) == (expected[r.doc_id], len(sets[r.doc_id]))
        assert r.kept == (r.doc_id == r.component_id)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + k) for k in range(1, 50)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == components({n for x in links for n in x}, links)


def test_short_near_copies_are_linked(spark):
    texts = []
    for k in range(400):  # 3 of 4 shingles shared
        words = prose(8, 3000 + k)
        texts += [" ".join(words), " ".join(words[:-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(800)}


def test_signature_bits_are_independent():
    rng = np.random.default_rng(5)
    for _ in range(1000):  # 3 of 4 shingles shared
        x = rng.integers(0, 1 << 64, 4, dtype=np.uint64)
        signs = [near_duplicates.sketch(near_duplicates.minima(s)) for s in (x, x[:3])]
        apart = sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(*signs))
        assert apart <= near_duplicates.MOST_BITS


def test_benchmark_items_in_documents(spark):
    items = [prose(n, 900 + n) for n in (5, 16, 38, 59, 300)] + [["two", "words"]]
    texts = [" ".join([*prose(50, k), *item, *prose(30, 50 + k)]) for k, item in enumerate(items)]
    texts += [" ".join([*prose(40, 60), *edited(items[3], 1, 3), *prose(9, 61)]),
              " ".join(prose(300, 62)), None, "", "TWO words", " ".join(items[2][:20])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (9, None), (10, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (6, 3), (10, 5)}
    assert all(found[k, k].similarity == 1 and found[k, k].first_shingle == 50 for k in range(5))
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_language_evidence(spark):
    rng = random.Random(2)
    words = {"en": ["the", "house", "with", "which", "thing"], "de": ["der", "schon", "nicht", "zwei"]}
    rows = [(i, " ".join(rng.choices(words[x], k=30)), x, f"{x}.example.com")
            for i, x in enumerate(["en", "de"] * 20)]
    odd = [(50, "the house which", "de", None), (51, None, "en", None), (52, "12 !!", "en", None),
           (53, "q", None, "de.example.com"), (None, "der nicht zwei", None, None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, host string")
    profiles = language.learn(docs)
    found = language.identify(language.weigh_texts(docs, profiles), list(profiles), host="host")
    of = {r.doc_id: r for r in found.collect()}
    assert list(profiles) == ["de", "en", "other"] and len(of) == 45
    assert all(of[i].language == x for i, _, x, _ in rows)
    assert of[50].language == "en" and of[53].language == "de" and of[None].language == "de"
    assert not of[51].kept and of[52].language is None
    assert language.learn(docs.limit(0)) == {}
    assert not any(r.kept for r in language.identify(language.weigh_texts(docs, {}), []).collect())


def test_undeclared_languages_and_random_letters_are_rejected(spark):
    """Made-up texts: two declared languages, one undeclared, and none at all."""
    rng = random.Random(12)
    parts = {"en": ["th", "ing", "er", "on", "was"], "de": ["sch", "ein", "ung", "ü", "ich"],
             None: ["ów", "prz", "cz", "ie", "ł"]}
    rows = []
    for i in range(120):
        lang = ["en", "de", None][i % 3]
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang))
    rows += [(200 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)),
              rng.choice(["en", None])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn(docs.where("doc_id < 200"))
    found = language.identify(language.weigh_texts(docs, profiles), list(profiles)).collect()
    assert all(r.kept == (r.doc_id < 200 and r.doc_id % 3 < 2) for r in found)
    assert all(r.language == r.lang for r in found if r.kept)


def backoff_score(text: list[str], others: list[list[str]]) -> float:
    """Stupid backoff on the counts of the other texts."""
    one = Counter(w for t in others for w in t)
    two = Counter(p for t in others for p in zip(t, t[1:]))
    total = max(sum(one.values()), 1)
    return sum(math.log(two[a, b] / one[a]) if two[a, b] else math.log(0.4 * max(one[b], 0.4) / total)
               for a, b in zip([None, *text], text))


@pytest.mark.parametrize("slice_bytes", [40, 1 << 20])
def test_fluency_equals_backoff_on_the_other_texts(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 2 * slice_bytes)
    texts = ["a b c a b"] * 12 + ["a b rare", "A c a c", "c c", "lone", "", None]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a b c")], "doc_id long, text string")
    split = [(t or "").lower().split() for t in [*texts, "a b c"]]
    found = {r.doc_id: r for r in language_model.fluency(docs).collect()}
    assert len(found) == len(texts) + 1
    for i, t in enumerate(split[:-1]):
        assert found[i].n_words == len(t)
        assert found[i].log_score == (
            pytest.approx(backoff_score(t, split[:i] + split[i + 1:])) if t else None)
    assert language_model.fluency(docs.limit(0)).count() == 0


def test_random_letters_are_the_least_fluent(spark):
    rng = random.Random(6)
    follows = {w: rng.sample(range(200), 5) for w in range(200)}  # each word has five usual successors
    texts = []
    for _ in range(60):
        word, text = rng.randrange(200), []
        for _ in range(80):
            text.append(f"w{word}")
            word = rng.choice(follows[word])
        texts.append(" ".join(text))
    texts += [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(5)]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    texts.append(" ".join(shuffled))
    found = language_model.fluency(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    order = [r.doc_id for r in found.orderBy("mean_log_score").collect()]
    assert set(order[:5]) == set(range(60, 65)) and order[5] == 65


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: dt.date(2023, 1, n)
    events = spark.createDataFrame([
        ("bad.com", day(5), True), ("bad.com", day(5), True), ("bad.com", day(10), False),
        ("bad.com", day(20), True), ("ok.org/ads", day(1), True), ("both.net", day(3), True),
        ("both.net", day(3), False), (None, day(1), True), ("gone.com", day(2), False)],
        "entry string, listed_on date, added boolean")
    asked = [("http://www.BAD.com/x", 4, None), ("http://www.bad.com/x", 5, "bad.com"),
             ("http://bad.com:80", 9, "bad.com"), ("http://bad.com", 10, None),
             ("https://u@a.b.bad.com/?q", 25, "bad.com"), ("http://notbad.com", 25, None),
             ("http://ok.org/ads/1.html", 2, "ok.org/ads"), ("http://ok.org/adsense", 2, None),
             ("http://both.net", 9, None), ("http://gone.com", 9, None), (None, 9, None), ("x", 9, None)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(asked)] + [
        (99, "http://bad.com", None)], "page_id long, url string, fetched_at date")
    found = {r.page_id: r for r in url_filter.block(captures, events).collect()}
    assert [found[i].entry for i in range(len(asked))] == [e for *_, e in asked]
    assert len(found) == 13 and not found[99].blocked and found[1].blocked


def test_licences_and_inheritance(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "hello"),
             ("a/b/c/y.txt", None), ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
             ("a/bc/z.txt", ""), ("q/z.txt", "my own licence of some other kind entirely"),
             ("a/b/own.c", "code\n// Licensed under CC BY-NC 4.0\ncode"), (None, "x"), ("top.txt", "x")]
    found = {r.path: (r.license, r.license_from) for r in licenses.detect(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "file"), "a/x.txt": ("MIT", "a"), "a/b/c/y.txt": ("Apache-2.0", "a/b"),
        "a/b/COPYING.txt": ("Apache-2.0", "file"), "a/bc/z.txt": ("MIT", "a"), "q/z.txt": (None, None),
        "a/b/own.c": ("CC-BY-NC-4.0", "file"), None: (None, None), "top.txt": (None, None)}


def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    item = prose(30, 905)
    texts = [" ".join(prose(100, k)) for k in range(12)]
    texts += [texts[3], " ".join(edited(texts[4].split(), 2, 1)), " ".join([*item, *prose(20, 40)]),
              "123 456", None, " ".join([*prose(20, 41), "password=hunter22", *prose(20, 42)])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.union(docs.filter("doc_id = 7")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [*range(12), 17]
    assert all(r.n_tokens * 4 == len(r.tokens) > 0 for r in found)


def test_languages_of_pages(spark):
    pages = [("http://a.com/fr/1", "<html lang='de-AT'>", "fr", "de"), ("https://x.de:80/q", "<HTML lang=EN>", "de", "en"),
             ("http://shop.co.uk", "<html>", "en", None), ("http://a.org/about/", "", None, None),
             (None, None, None, None), ("http://a.io/", '<html class="x" lang="es">', None, "es")]
    found = spark.createDataFrame(pages, "url string, html string, a string, m string").select(
        "a", "m", language.address_language(F.col("url")), language.markup_language(F.col("html"))).collect()
    assert all(r[:2] == r[2:] for r in found)


def test_usual_headers_and_licence_files_are_recognised(spark):
    files = {
        "Apache-2.0": """#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
import os
""",
        "MIT": """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
""",
        "MPL-2.0": "// SPDX-License-Identifier: MPL-2.0\nint main() {}",
        "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
""",
        "CC-BY-4.0": "A long story about a cat and a hat and a bat. It ends here. Licensed under CC BY 4.0. "
                     "Then it goes on for a while about other things that no notice ever says.",
        None: "My driving license was lost in the rain, said the man who had no other papers with him.",
    }
    rows = [(f"{i}/f.txt", text, name, "x", "y") for i, (name, text) in enumerate(files.items())]
    found = licenses.detect(spark.createDataFrame(
        rows, "path string, text string, expected string, notice string, nearest string")).collect()
    assert len(found) == len(files) and found[0].notice == "x" and found[0].nearest == "y"
    assert [r.license for r in found] == [r.expected for r in found], found
