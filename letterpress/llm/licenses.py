"""License notices in texts.

Notices are templates, compared with texts by shingles of five words. MinHash
bands over short overlapping windows of a text say which templates may be near;
the shingles around such a place then decide. Where several templates match the
same words, as notices of related licenses do, the one that explains most of them
stays. Everything is a column expression: no Python runs per row and nothing is
shuffled.

Windows hold four shingles and start at every second one, and a template is
filed under its windows at every start. Where five shingles of a notice in a row
are unchanged, a window of the text is equal to one of the template, so all bands
agree. Partly changed windows agree in some band with the probability that
:func:`collision_probability` gives. Templates too short for that are filed
under windows of one shingle, where bands and shingles are the same.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterpress.llm.tables import read_table

SHINGLE_WORDS = 5
#: Share of a template's shingles that a text must hold.
CONTAINMENT = 0.8
WINDOW = 4
STRIDE = 2
BANDS = 3
ROWS = 2
#: Templates with fewer shingles are filed by single shingles.
SHORT_TEMPLATE = 8

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation"
_LATER = _GNU + ", either version {} of the License, or (at your option) any later version"
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met"
)
_BSD = (
    _REDISTRIBUTION + ": Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution. "
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission. "
)
_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
_ANY_PURPOSE = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted"
)

#: Notices by SPDX identifier. ``LicenseRef-BSD`` is the opening that all BSD licenses share, without
#: the clauses that tell them apart.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a "
     "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0-only", _GNU.format("General Public License version 2")),
    ("GPL-2.0-only", _GNU.format("General Public License") + "; version 2 of the License"),
    ("GPL-2.0-or-later", _LATER.format("General Public License", "2")),
    ("GPL-2.0-or-later", _GNU.format("General Public License")
     + "; either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0-only", _GNU.format("General Public License") + ", version 3 of the License"),
    ("GPL-3.0-or-later", _LATER.format("General Public License", "3")),
    ("LGPL-2.0-or-later", _LATER.format("Library General Public License", "2")),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1-or-later", _LATER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0-or-later", _LATER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0-only", _GNU.format("Affero General Public License") + ", version 3 of the License"),
    ("AGPL-3.0-or-later", _LATER.format("Affero General Public License", "3")),
    ("LicenseRef-BSD", _REDISTRIBUTION),
    ("BSD-2-Clause", _BSD + _AS_IS),
    ("BSD-3-Clause", _BSD + _NO_ENDORSEMENT + _AS_IS),
    ("BSD-4-Clause", _BSD + "All advertising materials mentioning features or use of this software must "
     "display the following acknowledgement: This product includes software developed by the organization. "
     + _NO_ENDORSEMENT + _AS_IS),
    ("ISC", _ANY_PURPOSE + ", provided that the above copyright notice and this permission notice appear in "
     "all copies"),
    ("0BSD", _ANY_PURPOSE + ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
     "applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
     "of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
]


def collision_probability(similarity: float, bands: int = BANDS, rows: int = ROWS) -> float:
    """How likely two windows of this Jaccard similarity agree in at least one band."""
    return 1 - (1 - similarity**rows) ** bands


def text_words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def with_shingles(rows: DataFrame, text_col: str) -> DataFrame:
    """``rows`` with ``shingles``: a hash per five consecutive words, in text order.

    Each step is a projection of its own, so that arrays are built once per text.
    """
    rows = rows.withColumn("words", F.transform(text_words(F.col(text_col)), lambda w: F.xxhash64(w)))
    last = F.size("words") - SHINGLE_WORDS
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE_WORDS)]),
    )
    none = F.array().cast("array<long>")
    return rows.withColumn("shingles", F.when(last >= 0, shingles).otherwise(none)).drop("words")


def band_hashes(shingles: Column, stride: int) -> Column:
    """Bands of every window of a text, as arrays of ``BANDS`` hashes."""

    def bands(start: Column) -> Column:
        def least(row: int) -> Column:
            mask = F.xxhash64(F.lit(row))
            return F.least(*[F.get(shingles, start + k).bitwiseXOR(mask) for k in range(WINDOW)])

        return F.array(
            *[
                F.xxhash64(F.lit(band), *[least(band * ROWS + row) for row in range(ROWS)])
                for band in range(BANDS)
            ]
        )

    last = F.size(shingles) - WINDOW
    return F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(stride)), bands)
    ).otherwise(F.array().cast("array<array<long>>"))


def filed_notices(spark: SparkSession, notices: list[tuple[str, str]]) -> list[dict]:
    """Each notice with its shingles and the hashes it is filed under."""
    rows = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(notices)], "n int, license string, text string"
    )
    rows = with_shingles(rows, "text")
    rows = rows.withColumn("bands", F.flatten(band_hashes(F.col("shingles"), 1))).orderBy("n")
    filed = []
    for r in rows.collect():
        if not r["shingles"]:
            words = len(re.findall("[a-z0-9]+", r["text"].lower()))
            raise ValueError(f"a notice needs {SHINGLE_WORDS} words, this one has {words}: {r['text']}")
        short = len(r["shingles"]) < SHORT_TEMPLATE
        filed.append({"license": r["license"], "shingles": sorted(set(r["shingles"])), "short": short,
                      "keys": sorted(set(r["shingles"] if short else r["bands"]))})
    return filed


def license_scan(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, licenses, matches)`` per record.

    ``matches`` lists the notices found, each with its license, the share of its
    shingles held and the word at which the text around it begins; ``licenses``
    the distinct licenses in order. Of notices that match mostly the same words only
    the one that holds most of them is listed. A null text, or one of fewer than five words,
    holds none. The notices are a list in the program, so they travel inside the
    expression.
    """
    filed = filed_notices(docs.sparkSession, notices or NOTICES)
    single = sorted({k for f in filed if f["short"] for k in f["keys"]})
    banded = sorted({k for f in filed if not f["short"] for k in f["keys"]})

    def places(shingles: Column, bands: Column) -> Column:
        """Shingle positions at which some notice may be near."""
        by_shingle = F.filter(
            F.transform(shingles, lambda x, i: F.when(x.isin(single), i)), lambda i: i.isNotNull()
        )
        by_band = F.filter(
            F.transform(bands, lambda b, i: F.when(F.exists(b, lambda x: x.isin(banded)), i * STRIDE)),
            lambda i: i.isNotNull(),
        )
        return F.array_distinct(F.concat(by_shingle, by_band))

    def match(shingles: Column, near: Column, number: int, notice: dict) -> Column:
        """The best place of one notice."""
        size = len(notice["shingles"])
        wanted = F.array(*[F.lit(k) for k in notice["shingles"]])

        def held(place: Column) -> Column:
            start = F.greatest(place - size, F.lit(0))
            around = F.slice(shingles, start + 1, F.lit(2 * size + WINDOW))
            return F.struct(
                (F.size(F.array_intersect(wanted, around)) / F.lit(size)).alias("containment"),
                (-start).alias("before"),
            )

        best = F.array_max(F.transform(near, held))
        return F.struct(
            F.lit(number).alias("notice"),
            best["containment"].alias("containment"),
            (-best["before"]).alias("word"),
        )

    def placed(shingles: Column, found: Column) -> Column:
        """A match with its license and the positions of the shingles that it explains."""
        wanted = F.get(every_wanted, found["notice"])
        around = F.slice(shingles, found["word"] + 1, F.lit(2) * F.size(wanted) + WINDOW)
        at = F.transform(around, lambda x, i: F.when(F.array_contains(wanted, x), found["word"] + i))
        return F.struct(
            F.get(names, found["notice"]).alias("license"),
            found["containment"].alias("containment"),
            found["word"].alias("word"),
            F.filter(at, lambda i: i.isNotNull()).alias("at"),
            found["notice"].alias("notice"),
        )

    def rank(m: Column) -> Column:
        return F.struct(F.size(m["at"]), m["containment"], -m["notice"])

    def explained(m: Column) -> Column:
        """Whether a better match holds most of the words of this one."""
        return F.exists(
            "placed",
            lambda o: (rank(o) > rank(m)) & (2 * F.size(F.array_intersect(o["at"], m["at"])) > F.size(m["at"])),
        )

    every_wanted = F.array(*[F.array(*[F.lit(k) for k in notice["shingles"]]) for notice in filed])
    names = F.array(*[F.lit(notice["license"]) for notice in filed])
    found = with_shingles(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text")
    found = found.select("doc_id", "shingles", band_hashes(F.col("shingles"), STRIDE).alias("bands"))
    found = found.select("doc_id", "shingles", places(F.col("shingles"), F.col("bands")).alias("near"))
    every = F.array(*[match(F.col("shingles"), F.col("near"), i, notice) for i, notice in enumerate(filed)])
    none = F.expr("cast(array() as array<struct<license:string,containment:double,word:int>>)")
    matches = F.when(F.size("near") > 0, F.filter(every, lambda m: m["containment"] >= CONTAINMENT))
    found = found.select("doc_id", "shingles", matches.alias("matches"))
    found = found.select("doc_id", F.transform("matches", lambda m: placed(F.col("shingles"), m)).alias("placed"))
    best = F.transform(
        F.filter("placed", lambda m: ~explained(m)),
        lambda m: F.struct(m["license"].alias("license"), m["containment"].alias("containment"), m["word"].alias("word")),
    )
    return found.select("doc_id", F.coalesce(best, none).alias("matches")).select(
        "doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_scan(read_table(spark, tables_dir, "documents"))
