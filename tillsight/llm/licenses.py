"""Licences of the files of a source tree.

1. The paragraphs, lines and sentences of a file that speak of licensing are its
   *notices*. Each becomes a sparse vector of TF-IDF weighted words. Of its cosines
   with the licence templates, the best one at or above ``LEAST_COSINE`` names the
   file's licence.
   Templates are short notices, standard headers, identifier lines, and the
   titles and opening clauses by which whole licence texts are known.
2. A directory that holds a licence file (``LICENSE``, ``COPYING`` and the like)
   has that file's licence. A file without a notice of its own inherits from
   the nearest directory above it that has one: each directory is joined with
   its ancestors, and the longest path wins.

Templates are few and go to every task, so a file is matched where its text is read and
only its licence is kept. Inheritance is worked out once for each directory, not
for each file.

Defined results: null and empty texts have no notice and inherit; ties between
templates go to the longer one, then to the first name; two licence files in one directory: the better
match, then the first name; rows with a null path keep their own licence and
inherit nothing; repeated rows give repeated rows; columns named like a result
are replaced.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored

LEAST_COSINE = 0.6
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"
NOTICE = (r"(?i)licen[cs]e|spdx|permission is hereby granted|public domain|permission to use, copy"
          r"|redistribution and use|neither the name of|\bcc[ -](by|0|zero)|\bcc0\b")
#: A line with nothing but comment signs parts paragraphs; a full stop and a space, sentences.
PARAGRAPH_END, SENTENCE_END = r"\n[ \t\r/*#;%!-]*(?=\n)", r"(?<=[.;!?])\s+"

#: How files state the common licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Use of this source code is governed by the 2-Clause Simplified BSD License"),
    ("BSD-3-Clause", "Use of this source code is governed by the 3-Clause New BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 Creative Commons Attribution"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    # Standard headers and permission notices.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
     "this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without "
     "modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may "
     "be used to endorse or promote products derived from this software without specific prior "
     "written permission."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License as published by the Free Software Foundation; either "
     "version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission "
     "notice appear in all copies."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     'software and associated documentation files (the "Software"), to deal in the Software without '
     "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
     "Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
     "If a copy of the MPL was not distributed with this file, You can obtain one at "
     "http://mozilla.org/MPL/2.0/."),
    # Titles of the full texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
TEMPLATES += tuple((name, f"SPDX-License-Identifier: {name}")
                   for name in sorted({name for name, _ in TEMPLATES}))

_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def template_vectors(templates=TEMPLATES):
    """Unit TF-IDF vectors of the templates: (license, number of words) of each, the
    weights that a word has in them, and the words' inverse document frequencies."""
    counts = [Counter(re.findall(_WORD, text.lower())) for _, text in templates]
    found = Counter(w for count in counts for w in count)
    idf = {w: math.log((1 + len(counts)) / (1 + n)) + 1 for w, n in found.items()}
    weights = {w: [] for w in idf}
    for number, count in enumerate(counts):
        length = math.hypot(*(n * idf[w] for w, n in count.items()))
        for w, n in count.items():
            weights[w].append((number, n * idf[w] / length))
    return [(name, count.total()) for (name, _), count in zip(templates, counts)], weights, idf


def _notices(paragraphs) -> set[str]:
    """The paragraphs, and those of their lines and sentences that speak of licensing."""
    parts = [part for p in paragraphs for part in [*p.split("\n"), *re.split(SENTENCE_END, p)]]
    return {p.lower() for p in paragraphs} | {p.lower() for p in parts if re.search(NOTICE, p)}


def license_matcher(templates=TEMPLATES):
    """Column function from a file's licensing paragraphs to its license and cosine."""
    names, weights, idf = template_vectors(templates)
    unknown = math.log(1 + len(templates)) + 1  # words of no template make a notice less similar

    def best(paragraphs) -> tuple[str | None, float | None]:
        matches = []
        for notice in _notices(paragraphs):
            parts = {w: n * idf.get(w, unknown) for w, n in Counter(re.findall(_WORD, notice)).items()}
            products = Counter()
            for w in parts.keys() & weights.keys():
                for number, weight in weights[w]:
                    products[number] += parts[w] * weight
            length = math.hypot(*parts.values())
            matches += [(-round(product / length, 9), -names[number][1], names[number][0])
                        for number, product in products.items()]
        far, _, name = min(matches, default=(0.0, 0, None))
        return (name, -far) if -far >= LEAST_COSINE else (None, None)

    @F.pandas_udf("license string, cosine double")
    def matched(paragraphs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, None) if p is None else best(p) for p in paragraphs],
                            columns=["license", "cosine"])

    return matched


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def detect(files: DataFrame) -> DataFrame:
    """Add license, cosine, and license_from (``file``, or the directory it is
    inherited from) to files with path and text, in place of the text."""
    own = [c for c in files.columns if c not in ("text", "license", "cosine", "license_from")]
    paragraphs = F.filter(F.split("text", PARAGRAPH_END), lambda p: p.rlike(NOTICE))
    # The input's columns wait in one struct, whatever their names.
    named = stored(files.select(
        F.struct(*own).alias("own"), "path", _folder(F.col("path")).alias("_in"),
        license_matcher()(F.when(F.size(paragraphs) > 0, paragraphs)).alias("found")).select(
        "own", "path", "_in", "found.*"), "licenses")
    holders = named.where("license is not null").where(
        F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE)).groupBy(
        F.col("_in").alias("holder")).agg(F.min(F.struct(
            (-F.col("cosine")).alias("far"), "license")).alias("given"))
    parts = F.split(F.col("_in"), "/")
    above = named.select("_in").where("_in is not null").distinct(
    ).select("_in", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).select(
        "_in", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("holder"))
    inherited = above.join(holders, "holder").groupBy("_in").agg(
        F.max(F.struct("depth", "holder", "given")).alias("nearest"))
    return named.join(inherited, "_in", "left").withColumn(
        "license_from", F.when(F.col("license").isNotNull(), F.lit("file")).otherwise(
            F.col("nearest.holder"))).withColumn(
        "license", F.coalesce("license", "nearest.given.license")).select(
        "own.*", "license", "cosine", "license_from")
