"""Licences of files: from their own notices, else from the nearest directory above.

Passages that speak of a licence are compared with known notices by the cosine of
sparse TF-IDF vectors: around every mention its sentence, line and paragraph, and for
each notice the words that stand where the notice would. A file without a notice of its own inherits what a licence file
in its directory says, or in the nearest directory above that has one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.llm.tokens import raw_texts

#: The licence of files that grant nothing. Free licences say "all rights reserved" too, so any other notice goes first.
RESERVED = "proprietary"
#: Names of licences in running text, by SPDX identifier.
TITLES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["Creative Commons Zero 1.0 Universal License", "CC0 1.0"],
    **{
        f"CC-{short}-4.0": [f"Creative Commons {name} 4.0 International License", f"CC {short} 4.0"]
        for short, name in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
}
_GNU = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
_GNU_FILE = "Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
#: Headers of files and openings of licence files, as the licences word them.
WORDINGS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "MIT": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": [_BSD + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"],
    "BSD-3-Clause": [
        _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ],
    **{f"GPL-{v}.0": ["This program is free software; you can redistribute it and/or modify it " + _GNU.format("General Public License", v)] for v in "23"},
    **{f"LGPL-{v}": ["This library is free software; you can redistribute it and/or modify it " + _GNU.format("Lesser General Public License", v.removesuffix(".0"))] for v in ("2.1", "3.0")},
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it " + _GNU.format("Affero General Public License", 3),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 " + _GNU_FILE,
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. Unauthorized copying is prohibited."],
}
WORDINGS["GPL-2.0"].append("GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 " + _GNU_FILE)
WORDINGS["GPL-3.0"].append("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 " + _GNU_FILE)
WORDINGS["LGPL-2.1"].append("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 " + _GNU_FILE)
WORDINGS["LGPL-3.0"].append("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 " + _GNU_FILE)


def _wordings(name: str) -> list[str]:
    short = [f"{verb} under {'' if title.startswith('CC') else 'the '}{title}." for title in TITLES.get(name, []) for verb in ("Licensed", "Released", "This work is licensed")]
    forms = [name, f"{name}-only", f"{name}-or-later"] if "GPL" in name else [name]
    tags = [f"SPDX-License-Identifier: {form}" for form in forms if name != RESERVED]
    return [*short, *tags, *WORDINGS.get(name, [])]


#: Notices by SPDX identifier.
NOTICES = {name: _wordings(name) for name in sorted(TITLES.keys() | WORDINGS.keys())}
#: What a passage must mention to be compared.
MENTION = re.compile(r"licen[cs]e|all rights reserved|permission is hereby|permission to use|redistribution and use|free software|free and unencumbered|eclipse public|\bcc[ -]by|\bcc0", re.IGNORECASE)
#: One of these is in every such mention in lower case; looking for them is much faster.
HINTS = ("licen", "all rights reserved", "permission", "redistribution and use", "free software", "free and unencumbered", "eclipse public", "cc by", "cc-by", "cc0")
#: Paragraphs with more characters are compared by their lines only.
LONGEST_NOTICE = 4096
#: Names of licence files.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*\n")
TERM = re.compile(r"\w+(?:[.-]\w+)*")


#: Words that tell licences with much the same wording apart, by the part of a term that says so.
VARIANTS = {w: w for w in "apache mit isc mozilla eclipse boost affero lesser noncommercial sharealike noderivatives endorse".split()} | {"agpl": "affero", "lgpl": "lesser"}
JOINED_VARIANTS = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
VERSION = re.compile(r"v?(\d+(?:\.\d+)?)")
#: Cosines that differ by no more than this are told apart by how much of a notice is there.
CLOSE = 0.05


def _terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def _marks(words: Sequence[str]) -> frozenset[str]:
    """Variants and versions that a passage names."""
    found = set()
    for before, word in zip(["", *words], words):
        parts = word.split("-")
        found |= {VARIANTS[p] for p in parts if p in VARIANTS}
        found |= {JOINED_VARIANTS[p] for p in parts if len(parts) > 1 and p in JOINED_VARIANTS}
        versions = [VERSION.fullmatch(p) for p in parts]
        found |= {v[1].removesuffix(".0") for v in versions if v and ("." in v[1] or before in ("version", "v"))}
    return frozenset(found)


@dataclass(frozen=True)
class NoticeIndex:
    """TF-IDF vectors of known notices over the terms that occur in them."""

    names: list[str]
    terms: dict[str, int]
    idf: np.ndarray
    vectors: np.ndarray
    lengths: list[int]
    marks: list[frozenset[str]]
    mentions: list[list[int]]

    @classmethod
    def of(cls, notices: dict[str, list[str]]) -> NoticeIndex:
        names, texts = zip(*[(name, text) for name, own in sorted(notices.items()) for text in own])
        words = [_terms(text) for text in texts]
        counts = [Counter(w) for w in words]
        terms = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        weights = np.zeros((len(names), len(terms)))
        for row, own in enumerate(counts):
            for term, n in own.items():
                weights[row, terms[term]] = n
        idf = np.log((1 + len(names)) / (1 + (weights > 0).sum(0))) + 1
        weights *= idf
        mentions = [sorted({len(_terms(text[: m.start() + 1])) - 1 for m in MENTION.finditer(text)}) for text in texts]
        return cls(list(names), terms, idf, weights / np.linalg.norm(weights, axis=1, keepdims=True), [len(w) for w in words], [_marks(w) for w in words], mentions)

    def cosines(self, words: Sequence[str], rows: slice = slice(None)) -> np.ndarray:
        """Nearness to the notices; terms that no notice has count as rare ones."""
        vector, other = np.zeros(len(self.terms)), 0.0
        for term, n in Counter(words).items():
            at = self.terms.get(term)
            if at is None:
                other += (n * self.idf.max()) ** 2
            else:
                vector[at] = n * self.idf[at]
        return self.vectors[rows] @ vector / max(1e-12, np.sqrt(vector @ vector + other))

    def windows(self, text: str, min_score: float) -> Iterator[tuple[float, int]]:
        """Each notice's nearness to the words in its place around every mention, where it can reach ``min_score``."""
        found = list(TERM.finditer(text))
        words, starts = [m.group().lower() for m in found], [m.start() for m in found]
        reach, seen = max(self.lengths), set()
        for m in MENTION.finditer(text):
            at = bisect_right(starts, m.start()) - 1
            low = max(0, at - reach)
            near = tuple(words[low : at + reach])
            if (near, at - low) in seen:
                continue
            seen.add((near, at - low))
            present = np.zeros(len(self.terms))
            present[[self.terms[t] for t in set(near) if t in self.terms]] = 1
            # No cosine exceeds the length of the notice's vector over the terms at hand.
            for row in np.flatnonzero(self.vectors**2 @ present >= min_score**2 - 1e-9):
                for place in self.mentions[row]:
                    own = near[max(0, at - low - place) : max(0, at - low - place + self.lengths[row])]
                    if _marks(own) == self.marks[row]:
                        yield float(self.cosines(own, slice(row, row + 1))[0]), int(row)

    def nearest(self, text: str, min_score: float) -> tuple[float | None, str | None]:
        """Score and licence of the clearest notice in a text, of the same variant and version."""
        lowered = text.lower()
        if not any(hint in lowered for hint in HINTS) or not MENTION.search(text):
            return None, None
        found = [(score, row) for score, row in self.windows(text, min_score) if score >= min_score]
        for passage in passages(text):
            words = _terms(passage)
            own, cosines = _marks(words), self.cosines(words)
            found += [(float(cosines[row]), int(row)) for row in np.flatnonzero(cosines >= min_score) if self.marks[row] == own]
        found = [f for f in found if self.names[f[1]] != RESERVED] or found
        if not found:
            return None, None
        top = max(found)[0]
        score, row = max((f for f in found if f[0] >= top - CLOSE), key=lambda f: (self.lengths[f[1]], f))
        return score, self.names[row]


def passages(text: str) -> list[str]:
    """Sentences and lines that mention a licence, each line also joined with the rest of its paragraph."""
    out = []
    for m in MENTION.finditer(text):
        before, after = text[max(0, m.start() - LONGEST_NOTICE) : m.start()], text[m.start() : m.end() + LONGEST_NOTICE]
        out.append(SENTENCE_END.split(before)[-1] + SENTENCE_END.split(after, maxsplit=1)[0])
    out = list(dict.fromkeys(out))
    seen = -1
    for m in MENTION.finditer(text):
        if m.start() < seen:
            continue
        start, end = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.end())
        seen = end = len(text) if end < 0 else end
        out.append(text[start:end])
        low, high = max(0, start - LONGEST_NOTICE), end + LONGEST_NOTICE
        top, bottom = text.rfind("\n\n", low, start + 1), text.find("\n\n", end, high)
        if (top < 0 < low) or (bottom < 0 and high < len(text)):
            continue  # longer than any notice
        paragraph = text[top + 1 : bottom if bottom >= 0 else len(text)]
        if end - start < len(paragraph) <= LONGEST_NOTICE:
            out.append(paragraph)
    return out


def own_license(notices: dict[str, list[str]], text: str | Column = "text", min_score: float = 0.6) -> Column:
    """Struct of ``license`` and ``score`` of the passage nearest to a known notice; nulls if none reaches ``min_score``."""
    index = NoticeIndex.of(notices)

    @F.arrow_udf("license string, score double")
    def scanned(column: pa.Array) -> pa.Array:
        found = [index.nearest(t.decode(), min_score) for t in raw_texts(column)]
        return pa.StructArray.from_arrays([pa.array([f[1] for f in found], pa.string()), pa.array([f[0] for f in found], pa.float64())], ["license", "score"])

    return scanned(text)


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence of every file (path, text).

    One row per row of ``files``: path, ``license``, ``score`` of its own notice, and
    ``inherited_from`` (the directory whose licence file decided; null for an own
    notice). Of several licence files in a directory, the clearest notice counts. A file
    with neither has a null licence, and so has one without a path or text. Directories
    are resolved once each, whatever number of files they hold.
    """
    directory = F.regexp_replace(F.regexp_replace("path", r"[^/]*$", ""), r"/+$", "")
    scanned = files.select("path", directory.alias("directory"), own_license(notices or NOTICES).alias("own"))
    named = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    granted = scanned.where(named & F.col("own.license").isNotNull()).groupBy(F.col("directory").alias("above")).agg(F.max(F.struct("own.score", "own.license")).alias("given"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = scanned.where("directory IS NOT NULL").select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = ancestors.join(granted, "above").groupBy("directory").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    inherits = F.col("own.license").isNull()
    return scanned.join(nearest, "directory", "left").select(
        "path", F.coalesce("own.license", "nearest.given.license").alias("license"), "own.score", F.when(inherits, F.col("nearest.above")).alias("inherited_from")
    )
