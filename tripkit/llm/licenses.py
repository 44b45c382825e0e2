"""Licence scan: what licence each file is under, by its own notice or its folder's.

A text is read as one run of words, so comment signs and line breaks within a
notice do not matter.  Windows as long as each template slide over the whole
text and are compared with it as sparse TF-IDF vectors; the best cosine names
the licence.  An SPDX tag goes before all else, and a line that is only a
licence's title counts where no other notice is found.  A file without a
notice inherits from the nearest folder above it that has a licence file.

Defined cases: a null text has no notice; a null path has no folder and
inherits nothing; where a folder has several licence files the best match
decides, then the licence's name; repeated rows get equal results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.sources.workspace import saved

#: Licence and a notice that names it, as files carry it.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Proprietary", "Copyright. All rights reserved."),
    ("Proprietary", "All rights reserved."),
    *[(f"CC-{kind}-4.0", f"Released under CC {kind} 4.0.") for kind in ("BY", "BY-SA", "BY-NC")],
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
    *[
        (f"{short}-{version}.0", f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
        for short, kind, version in (("GPL", "General", 2), ("GPL", "General", 3), ("LGPL", "Lesser General", 3), ("AGPL", "Affero General", 3))
    ],
    *[
        (f"{short}-{version}.0", f"GNU {kind} PUBLIC LICENSE Version {version}, {date} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.")
        for short, kind, version, date in (
            ("GPL", "GENERAL", 2, "June 1991 Copyright (C) 1989, 1991"), ("GPL", "GENERAL", 3, "29 June 2007 Copyright (C) 2007"),
            ("LGPL", "LESSER GENERAL", 3, "29 June 2007 Copyright (C) 2007"), ("AGPL", "AFFERO GENERAL", 3, "19 November 2007 Copyright (C) 2007"),
        )
    ],
    *[
        (name, f"Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {more}")
        for name, more in (
            ("BSD-2-Clause", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"),
            ("BSD-3-Clause", "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
        )
    ],
)
#: Lines that are a licence's title and nothing else.
TITLES = (
    ("MIT", r"(?:the )?mit license(?: \(mit\))?"),
    ("ISC", r"(?:the )?isc license"),
    ("Apache-2.0", r"apache license,? (?:version )?2\.0"),
    ("BSD-2-Clause", r"bsd 2-clause license"),
    ("BSD-3-Clause", r"bsd 3-clause license"),
)
MIN_COSINE = 0.7
#: Of templates that match nearly as well as the best, one about twice as long says more.
NEARLY = 0.05
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([._-].*)?$"

_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ID = r"\(*[A-Za-z0-9][\w.+-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[\s#/*;-]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
_SPDX_RANGE = re.compile(r"(?:-only|-or-later|\+)(?![\w.+-])")
_TITLE = re.compile(r"(?im)^[^\w\n]*(?:" + "|".join(f"({title})" for _, title in TITLES) + r")[^\w\n]*$")


def words_in(text: str) -> list[str]:
    return _WORD.findall(text.translate(_LOWER))


def lines_around(text: str, start: int, stop: int) -> str:
    """The whole lines that ``text[start:stop]`` is in."""
    end = text.find("\n", stop)
    return text[text.rfind("\n", 0, start) + 1 : end if end >= 0 else len(text)].rstrip("\r")


VOCABULARY = frozenset(w for _, notice in TEMPLATES for w in words_in(notice))


def document_frequencies(files: DataFrame, text_col: str) -> tuple[int, dict[str, int]]:
    """The number of texts, and of those that have each word of the templates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update({"", *VOCABULARY.intersection(words_in(text.as_py() or ""))})
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    # A row for each word of the templates at most.
    found = dict(files.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect())
    return found.pop("", 0), found


class NoticeMatcher:
    """Finds the template that is most like a part of a text."""

    def __init__(self, texts: int, frequencies: dict[str, int]):
        self.weights = {w: math.log((1 + texts) / (1 + frequencies.get(w, 0))) + 0.1 for w in VOCABULARY}
        self.other = math.log(1 + texts) / 2 + 0.1  # for words that no template has
        self.numbers = {w: i for i, w in enumerate(self.weights, 1)}
        by_number = np.array([self.other, *self.weights.values()])
        self.squares = by_number**2
        self.templates = []
        for name, notice in TEMPLATES:
            words = words_in(notice)
            vector = self.vector(words)
            shares = by_number * [0.0, *[vector.get(w, 0.0) for w in self.weights]]
            self.templates.append((name, len(words), vector, shares))

    def vector(self, words: list[str]) -> dict[str, float]:
        raw = {w: n * self.weights.get(w, self.other) for w, n in Counter(words).items()}
        length = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {w: x / length for w, x in raw.items()}

    def best(self, text: str) -> tuple[str | None, float, str | None]:
        """(licence, cosine, lines) of the best match in the whole text; the cosine is 0 without one."""
        if tag := _SPDX.search(text):
            return _SPDX_RANGE.sub("", tag[1]), 1.0, lines_around(text, *tag.span())
        found = self.matches(words_in(text))
        # Rights are also reserved in texts that a licence then opens.
        found = [f for f in found if f[0] != "Proprietary"] or found
        if found:
            top = max(f[1] for f in found)
            name, cosine, start, length = max((f for f in found if f[1] >= top - NEARLY), key=lambda f: (f[3].bit_length(), f[1]))
            spans = [m.span() for m in _WORD.finditer(text.translate(_LOWER))][start : start + length]
            return name, cosine, lines_around(text, spans[0][0], spans[-1][1])
        if title := _TITLE.search(text):
            return TITLES[title.lastindex - 1][0], 1.0, title[0].strip("\r\n")
        return None, 0.0, None

    def matches(self, words: list[str]) -> list[tuple[str, float, int, int]]:
        """(licence, cosine, first word, words) of the best window of each template that has one."""
        if not words:
            return []
        numbers = np.fromiter((self.numbers.get(w, 0) for w in words), np.int32, len(words))
        squares = np.concatenate([[0.0], np.cumsum(self.squares[numbers])])
        found = []
        for name, length, template, shares in self.templates:
            length = min(length, len(words))
            products = np.concatenate([[0.0], np.cumsum(shares[numbers])])
            # A window's vector is at least as long as if all its words differed.
            most = (products[length:] - products[:-length]) / np.sqrt(squares[length:] - squares[:-length])
            likely = np.flatnonzero(most >= MIN_COSINE)
            top, at = 0.0, 0
            for i in likely[np.argsort(-most[likely], kind="stable")].tolist():
                if most[i] <= top:
                    break
                vector = self.vector(words[i : i + length])
                cosine = sum(x * vector.get(w, 0.0) for w, x in template.items())
                if cosine > top:
                    top, at = cosine, i
            if top >= MIN_COSINE:
                found.append((name, min(top, 1.0), at, length))
        return found


def folders_above(path: Column) -> Column:
    """The folders that ``path`` is in, as (folder, depth); the top has depth 0 and an empty name."""
    parts = F.split(path, "/")
    depths = F.sequence(F.lit(0), F.size(parts) - 1)
    return F.transform(depths, lambda d: F.struct(F.array_join(F.slice(parts, 1, d), "/").alias("folder"), d.alias("depth")))


def find_licenses(files: DataFrame, id_col: str = "id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(id, path, license, cosine, notice, found_in) for each row of ``files``.

    ``found_in`` is ``notice``, or the folder whose licence file applies, or
    null where no licence was found.
    """
    matcher = NoticeMatcher(*document_frequencies(files, text_col))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.best(text.as_py() or "") for text in batch.column(2)]
            columns = [pa.array([f[i] for f in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "path", "license", "cosine", "notice"])

    schema = T.StructType(
        [T.StructField("id", files.schema[id_col].dataType), T.StructField("path", T.StringType()),
         T.StructField("license", T.StringType()), T.StructField("cosine", T.DoubleType()), T.StructField("notice", T.StringType())]
    )
    own = saved(files.select(id_col, path_col, text_col).mapInArrow(match, schema), "licence-notices")
    own = own.withColumn("folder", F.regexp_extract("path", r"(?s)^(?:(.*)/)?[^/]*$", 1))
    is_license = F.rlike(F.substring_index("path", "/", -1), F.lit(LICENSE_FILE))
    best = F.struct((-F.col("cosine")).alias("order"), "license")
    granted = own.where(is_license & F.col("license").isNotNull()).groupBy(F.col("folder").alias("above")).agg(
        F.min(best)["license"].alias("granted")
    )
    # Each folder looks upwards once, whatever number of files it has.
    folders = own.where("path is not null").select(F.col("folder").alias("below")).distinct()
    chain = folders.select("below", F.inline(folders_above(F.concat("below", F.lit("/")))).alias("above", "depth"))
    nearest = chain.join(granted, "above").groupBy("below").agg(F.max(F.struct("depth", "above", "granted")).alias("nearest"))
    has_own = F.col("license").isNotNull()
    return own.join(nearest, F.col("folder") == F.col("below"), "left").select(
        F.col("id").alias(id_col),
        F.col("path").alias(path_col),
        F.coalesce("license", "nearest.granted").alias("license"),
        "cosine",
        "notice",
        F.when(has_own, F.lit("notice")).otherwise(F.col("nearest.above")).alias("found_in"),
    )
