"""Licences of files: from their own notices, or from the nearest directory above that declares one.

SPDX identifier lines name their licence themselves. Other notices are
compared with templates by the cosine of sparse TF-IDF vectors, in every run
of sentences and lines of a paragraph, because source headers wrap their
sentences. Licence files speak for their directory and everything below it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from math import log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.rows import map_texts
from sluice.session import ensure_checkpoint_dir

# Headers of the GNU licences, without the name of the work: it must not weigh against the name of the licence.
GNU = "This is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, {version}"
LATER = "either version {} of the License, or (at your option) any later version."
# Wordings of each licence's usual notice, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        GNU.format(kind="General", version="version 2."),
        GNU.format(kind="General", version=LATER.format("2")),
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        GNU.format(kind="General", version="version 3."),
        GNU.format(kind="General", version=LATER.format("3")),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        GNU.format(kind="Lesser General", version="version 2.1."),
        GNU.format(kind="Lesser General", version=LATER.format("2.1")),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        GNU.format(kind="Lesser General", version="version 3."),
        GNU.format(kind="Lesser General", version=LATER.format("3")),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        GNU.format(kind="Affero General", version="version 3."),
        GNU.format(kind="Affero General", version=LATER.format("3")),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
SPDX_ID = r"\(*[a-z0-9][a-z0-9.+-]*\)*"
SPDX = re.compile(rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)")
# Headers may wrap between any two words and start each line with comment marks.
CUE = re.compile(r"(?i)licen[cs]e|permission\W+is\W+hereby|redistribution\W+and\W+use|free\W+software|waived\W+all\W+copyright|released\W+under")
TERM = re.compile(r"[a-z]+|[0-9]+")
# Lines without a letter or digit, such as a lone comment mark, end a paragraph.
PARAGRAPH = re.compile(r"\n(?:[^\w\n]*\n)+")
PASSAGE = re.compile(r"\n+|(?<=[.!?])\s+(?=[A-Z])")
# Both BSD licences start alike; only the longer one has a clause on endorsement.
BSD_CONDITIONS = re.compile(r"(?i)redistributions\W+in\W+binary\W+form\W+must")
BSD_ENDORSEMENT = re.compile(r"(?i)endorse\W+or\W+promote")
LEAST_COSINE = 0.6
# A file whose notices make up this share of its words is a licence file, as is one with a name of this kind.
LICENCE_SHARE = 0.5
LICENCE_NAME = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


class Templates:
    """Unit TF-IDF vectors of the templates; rare terms weigh more."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        counted = [(name, Counter(TERM.findall(t.lower()))) for name, texts in templates.items() for t in texts]
        spread = Counter(term for _, terms in counted for term in terms)
        self.names = [name for name, _ in counted]
        self.weights = {term: 1 + log((1 + len(counted)) / (1 + n)) for term, n in spread.items()}
        self.unknown = 1 + log(1 + len(counted))
        # Longer runs than this are mostly other text.
        self.most_terms = 3 * max(terms.total() for _, terms in counted) // 2
        self.places: dict[str, list[tuple[int, float]]] = {term: [] for term in spread}
        for k, (_, terms) in enumerate(counted):
            length = sqrt(sum((n * self.weights[t]) ** 2 for t, n in terms.items()))
            for t, n in terms.items():
                self.places[t].append((k, n * self.weights[t] ** 2 / length))

    def growing(self, passages: list[Counter]) -> Iterator[tuple[float, str]]:
        """The highest cosine and its licence for the first passage, the first two joined, and so on; of equal ones the last by name."""
        products, square, held = [0.0] * len(self.names), 0.0, Counter()
        for terms in passages:
            for t, n in terms.items():
                square += self.weights.get(t, self.unknown) ** 2 * n * (n + 2 * held[t])
                for k, w in self.places.get(t, ()):
                    products[k] += n * w
            held.update(terms)
            best = max(products)
            yield min(1.0, best / sqrt(square or 1.0)), max(name for name, p in zip(self.names, products) if p == best)


def _notices(paragraph: str, templates: Templates) -> Iterator[tuple[float, str, int]]:
    """``(cosine, licence, words)`` of the notices in a paragraph, best first; they do not overlap."""
    starts = [0, *(m.end() for m in PASSAGE.finditer(paragraph))]
    passages = [paragraph[a:b] for a, b in zip(starts, [*starts[1:], len(paragraph)])]
    terms = [Counter(TERM.findall(p.lower())) for p in passages]
    # Passages in other scripts have no terms; their words fill a notice all the same.
    sizes = [t.total() or max(1, len(p.split())) for t, p in zip(terms, passages)]
    # The passage where the first cue at or after each passage ends.
    cued = [len(passages)] * (len(passages) + 1)
    for m in CUE.finditer(paragraph):
        i = bisect_right(starts, m.start()) - 1
        cued[i] = min(cued[i], bisect_right(starts, m.end() - 1) - 1)
    found = []
    for i in range(len(passages) - 1, -1, -1):
        cued[i] = min(cued[i], cued[i + 1])
        end, size = i, 0
        while end < len(passages) and (end == i or size + sizes[end] <= templates.most_terms):
            size += sizes[end]
            end += 1
        if cued[i] < end:
            found += [(cosine, name, i, j) for j, (cosine, name) in enumerate(templates.growing(terms[i:end]), i) if j >= cued[i] and cosine >= LEAST_COSINE]
    taken: set[int] = set()
    for cosine, name, i, j in sorted(found, key=lambda f: (-f[0], f[2], f[3])):
        if taken.isdisjoint(range(i, j + 1)):
            taken.update(range(i, j + 1))
            yield cosine, name, sum(len(p.split()) for p in passages[i : j + 1])


def _spdx_name(expression: str) -> str:
    """An SPDX expression with the names of `TEMPLATES`, which do not tell whether later versions are allowed too."""
    known = {name.lower(): name for name in TEMPLATES}

    def named(m: re.Match) -> str:
        return known.get(re.sub(r"(-only|-or-later|\+)$", "", m[0].lower()), m[0])

    expression = expression.rstrip(".-")
    if expression.count("(") != expression.count(")"):
        expression = expression.strip("()")
    return re.sub(r"[A-Za-z0-9.+-]+", named, expression)


def own_license(text: str, templates: Templates) -> tuple[str | None, float, float]:
    """``(licence, cosine, share)`` of the best notice in a whole text; ``share`` is the part of its words in notices.

    SPDX lines count as certain. Their licence may be one without a template,
    or an expression of several.
    """
    if not CUE.search(text):
        return None, 0.0, 0.0
    found, words, rest = (0.0, None), 0, text
    for m in SPDX.finditer(text):
        rest = rest.replace(m[0], "")
        if m[1].upper() not in ("NONE", "NOASSERTION"):
            words += len(m[0].split())
            found = max(found, (1.0, _spdx_name(m[1])), key=lambda f: f[0])
    for paragraph in PARAGRAPH.split(rest):
        if CUE.search(paragraph):
            for cosine, name, n in _notices(paragraph, templates):
                if name == "BSD-3-Clause" and BSD_CONDITIONS.search(text) and not BSD_ENDORSEMENT.search(text):
                    name = "BSD-2-Clause"
                words += n
                found = max(found, (cosine, name), key=lambda f: f[0])
    return found[1], found[0], words / max(len(text.split()), 1)


def own_licenses(files: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each file with its own ``license``, ``cosine`` and ``notice_share``."""

    def worker() -> Callable:
        templates = Templates(TEMPLATES)
        return lambda texts: (None, [list(c) for c in zip(*(own_license(t, templates) for t in texts))])

    return map_texts(files, keep, text, [("license", "string"), ("cosine", "double"), ("notice_share", "double")], worker)


def file_licenses(files: DataFrame, keep: list[str], path: str = "path", text: str = "text") -> DataFrame:
    """The licence of every file: ``keep``, ``path``, ``license``, ``cosine``, ``declared_in``.

    A file's own notice comes first (``declared_in`` is then its path). Else
    the nearest directory at or above it that holds a licence file decides;
    of several licence files there, the one closest to a template. Files
    without either have nulls. Null texts hold no notice; files with a null
    path inherit nothing; repeated rows stay repeated.
    """
    ensure_checkpoint_dir(files.sparkSession)
    keep = [c for c in keep if c != path]
    own = own_licenses(files, [*keep, path], text).withColumn("_directory", F.regexp_replace(path, "/?[^/]*$", "")).checkpoint()
    speaks = F.col("license").isNotNull() & ((F.col("notice_share") >= LICENCE_SHARE) | F.col(path).rlike(LICENCE_NAME))
    best = F.struct("cosine", "license")
    declared = own.where(speaks).groupBy(F.col("_directory").alias("_above")).agg(F.max(best)["license"].alias("_declared"))
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("path")))
    directories = own.select("_directory").where(F.col("_directory").isNotNull()).distinct()
    climbing = directories.select("_directory", F.explode(above).alias("up")).select("_directory", "up.depth", F.col("up.path").alias("_above"))
    # Materialised, so that a directory with very many files can be split in the last join.
    nearest = (
        climbing.join(declared, "_above")
        .groupBy("_directory")
        .agg(F.max(F.struct("depth", "_above", "_declared")).alias("_near"))
        .select(F.col("_directory").alias("_of"), "_near._above", "_near._declared")
        .checkpoint()
    )
    joined = own.join(nearest, own["_directory"] == nearest["_of"], "left")
    return joined.select(
        *keep,
        path,
        F.coalesce("license", "_declared").alias("license"),
        F.when(F.col("license").isNotNull(), F.col("cosine")).alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col(path)).otherwise(F.col("_above")).alias("declared_in"),
    )
