"""Find the license of every file from its header, or from the licence file nearest above it.

Texts that speak of licensing are compared with templates by the cosine of
sparse TF-IDF vectors: the whole text with full license texts, and each notice
in it with short ones.  A term's weight depends on the templates alone, so a
file gets the same license in every table.  A file without a license of its own
inherits the one of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.shared import saved, whole_text

# Usual notices of common licenses.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
LICENSE_LINE = r"(?i)licen[cs]e|copyright|spdx|permission is hereby|redistribution and use"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)[^/]*$"


SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+()-]+)*\)?)", re.I)
NOTICE_LINES = 3


def full_texts() -> list[tuple[str, str]]:
    """Name and full text of the licenses that come with this package."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [(file.stem, file.read_text(encoding="utf-8")) for file in files]


def closest(templates: list[tuple[str, str]]) -> Callable[[str], tuple[float, str | None]]:
    """Function that finds the template most similar to a text: its cosine and license."""
    counts = [(name, Counter(re.findall("[a-z0-9]+", text.lower()))) for name, text in templates]
    spread = Counter(term for _, count in counts for term in count)

    def vector(count: Counter) -> dict[str, float]:
        weights = {t: (1 + math.log(n)) * (math.log((len(counts) + 1) / (spread[t] + 1)) + 1) for t, n in count.items()}
        norm = math.sqrt(sum(weight**2 for weight in weights.values()))
        return {term: weight / norm for term, weight in weights.items()}

    vectors = [(name, vector(count)) for name, count in counts]

    def find(text: str) -> tuple[float, str | None]:
        found = vector(Counter(re.findall("[a-z0-9]+", text.lower())))
        similar = [(sum(w * found.get(term, 0.0) for term, w in known.items()), name) for name, known in vectors]
        return max(similar, key=lambda pair: round(pair[0], 9), default=(0.0, None))

    return find


def stated_license(text: Column, notices: list[tuple[str, str]] = TEMPLATES, least_notice: float = 0.6,
                   least_full: float = 0.8) -> Column:
    """License that a text states itself, as a struct of ``license`` and ``similarity``; both NULL if none.

    A full license text decides before an SPDX identifier, and that before the
    most similar notice.  A notice is a line that speaks of licensing, alone or
    with the lines that continue it.
    """
    full = full_texts()

    @F.pandas_udf("license string, similarity double")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text, of_notice, speaks = closest(full), closest(notices), re.compile(LICENSE_LINE)

        def best(text: str | None) -> tuple[str | None, float | None]:
            if text is None:
                return None, None
            similarity, name = of_text(text)
            if similarity >= least_full:
                return name, round(similarity, 9)
            if stated := SPDX.search(text):
                return re.sub(r"-only\b|-or-later\b|\+", "", stated[1]), 1.0
            lines = text.split("\n")
            starts = [i for i, line in enumerate(lines) if speaks.search(line)]
            found = {" ".join(lines[i : i + n]) for i in starts for n in range(1, NOTICE_LINES + 1)}
            similarity, name = max(map(of_notice, sorted(found)), key=lambda pair: round(pair[0], 9), default=(0.0, None))
            return (name, round(similarity, 9)) if similarity >= least_notice else (None, None)

        for texts in batches:
            yield pd.DataFrame([best(text) for text in texts], columns=["license", "similarity"])

    return find(F.when(text.rlike(LICENSE_LINE), text))


def scan_licenses(files: DataFrame, columns: list[str], notices: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License of every file by ``path`` and ``text``.

    Returns the named ``columns``, ``path``, ``license`` (NULL if none is
    found), ``similarity`` and ``inherited_from``, the directory whose licence
    file decided, if any.  Only its name makes a file a licence file, so a
    short file with a notice speaks for itself alone.  NULL texts state none.
    """
    path = F.coalesce("path", F.lit(""))
    read = files.select(F.struct(*columns).alias("kept"), path.alias("path"), stated_license(whole_text(), notices).alias("stated"))
    own = saved(
        read.select("kept", "path", "stated.*", F.col("path").rlike(LICENSE_FILE).alias("is_licence_file"),
                    F.regexp_replace("path", "/?[^/]*$", "").alias("directory")),
        "licenses",
    )

    # One license per directory, then one lookup per directory and not per file.
    best = F.max_by(F.struct("license", "similarity"), F.struct("similarity", "path"))
    licensed = own.where("is_licence_file and license is not null").groupBy("directory").agg(best.alias("inherited"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    steps = own.select("directory").distinct().select(F.col("directory").alias("below"), F.explode(F.array_distinct(above)).alias("directory"))
    nearest = steps.join(licensed, "directory").groupBy("below").agg(
        F.max_by(F.struct("inherited.*", "directory"), F.length("directory")).alias("inherited")
    )
    found = own.join(nearest.withColumnRenamed("below", "directory"), "directory", "left")
    inherits = F.col("license").isNull()
    return found.select(
        "kept.*", "path",
        F.coalesce("license", "inherited.license").alias("license"),
        F.coalesce("similarity", "inherited.similarity").alias("similarity"),
        F.when(inherits, F.col("inherited.directory")).alias("inherited_from"),
    )
