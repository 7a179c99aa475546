"""Scan for licence notices in documents, in DataFrame functions only.

A notice is found by its five-word shingles; a shorter one is a single shingle
of its own length. Overlapping windows over a text are compared with the
templates by MinHash bands, and every template that a window may hold is then
checked exactly: the window must contain at least 80% of the template's shingles.
Related licences share most of their wording, so it must also contain a shingle
that tells the template from each other one that resembles it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINMENT = 0.8
# A window is at most four times as long as its template, so the overlap of their shingles is at least 0.19 of
# their union when the window contains 80% of the template. With 64 bands of one hash, such a window
# is missed with probability 0.81 ** 64, about one in 700,000.
BANDS = 64

# Wording of common notices, by SPDX identifier. SPDX lists none for reserved rights, so that one is a reference of our own.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later "
        "version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ],
    "LGPL-2.1": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later "
        "version.",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ],
    "BSD-2-Clause": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE "
        "COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    ],
    "BSD-3-Clause": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
        "\"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as rows ``(license, text)``."""
    return spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts], "license string, text string")


def split_words(text: Column) -> Column:
    """The text's lower-case words, in order; empty for a missing text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, run: Column) -> Column:
    """Hashes of all runs of ``run`` words, in order; empty for fewer words."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - run + 1), lambda i: F.xxhash64(F.slice(words, i, run)))
    return F.when(F.size(words) >= run, hashes).otherwise(F.array().cast("array<long>"))


def bands(values: Column) -> Column:
    """The smallest hash of a set of shingles under each of ``BANDS`` hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(values, lambda v: F.xxhash64(v, band))))


def telling_shingles(known: DataFrame) -> DataFrame:
    """For each notice, the shingles that tell it from each other licence's notice that has 80% of its own.

    A notice that is wholly part of another has none against that one.
    """
    theirs = known.select(F.col("license").alias("other"), F.col("notice").alias("other_notice"), F.explode("notice").alias("shingle"))
    alike = (
        known.select("license", "notice", F.explode("notice").alias("shingle"))
        .join(theirs, "shingle")
        .where("license <> other")
        .groupBy("license", "notice", "other_notice")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= CONTAINMENT * F.size("notice"))
        .withColumn("telling", F.array_except("notice", "other_notice"))
    )
    return alike.where(F.size("telling") > 0).groupBy("license", "notice").agg(F.collect_set("telling").alias("telling"))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """List the licence notices in every document.

    Returns one row per document and licence: ``doc_id``, ``license``,
    ``containment`` (share of the notice's shingles found, 0.8 to 1) and
    ``first_word`` (where the window that holds them best begins, counted in words).

    Shingles that occur in no template say nothing about any and are left out
    before windows are formed, so most documents end there. Templates without
    any word are ignored. Rows that share a doc_id count as one document, a
    missing doc_id is reported as such, and missing or empty texts and an empty
    table give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    known = (
        (notices(spark) if templates is None else templates)
        .select("license", split_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("run", F.least(F.size("words"), F.lit(SHINGLE)))
        .select("license", "run", F.array_distinct(shingles(F.col("words"), F.col("run"))).alias("notice"))
        .distinct()
        # a template belongs to the windows of the next power of two, so those windows are not much longer than it
        .withColumn("reach", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int"))
    )
    # the templates' shingles: a few hundred numbers, fixed by the templates alone
    reaches: dict[int, list[int]] = {}
    runs: dict[int, set[int]] = {}
    for row in known.select("run", "reach", F.explode("notice").alias("shingle")).distinct().collect():
        reaches.setdefault(row["reach"], []).append(row["shingle"])
        runs.setdefault(row["run"], set()).add(row["shingle"])
    if not reaches:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, containment double, first_word int")

    def hits(words: Column, run: int) -> Column:
        hit = lambda s, i: F.when(s.isin(sorted(runs[run])), F.struct(F.lit(run).alias("run"), i.alias("at"), s.alias("shingle")))
        return F.array_compact(F.transform(shingles(words, F.lit(run)), hit))

    # bound to a variable so that the text is split once and not for every shingle
    all_hits = F.transform(F.array(split_words(F.col("text"))), lambda words: F.concat(*(hits(words, run) for run in sorted(runs))))[0]
    found = docs.select("doc_id", F.explode(all_hits).alias("hit")).select("doc_id", "hit.*")
    fitting = F.array_compact(F.array(*(F.when(F.col("shingle").isin(s), F.lit(reach)) for reach, s in sorted(reaches.items()))))
    slot = F.floor(F.col("at") / F.col("reach")).cast("int")
    windows = (
        found.withColumn("reach", F.explode(fitting))
        .withColumn("slot", F.explode(F.array(slot - 1, slot)))  # windows of twice the reach, each overlapping the next by half
        .groupBy("doc_id", "run", "reach", "slot")
        .agg(F.collect_set("shingle").alias("held"))
    )
    told = known.join(telling_shingles(known), ["license", "notice"], "left")
    banded = told.select("license", "notice", "telling", "run", "reach", F.posexplode(bands(F.col("notice"))).alias("band", "lowest"))
    candidates = (
        windows.select("*", F.posexplode(bands(F.col("held"))).alias("band", "lowest"))
        .join(F.broadcast(banded), ["run", "reach", "band", "lowest"])
        .dropDuplicates(["doc_id", "run", "reach", "slot", "license", "notice"])
    )
    containment = F.size(F.array_intersect("held", "notice")) / F.size("notice")
    return (
        candidates.withColumn("containment", containment)
        .where(F.col("containment") >= CONTAINMENT)
        .where(F.coalesce(F.forall("telling", lambda some: F.arrays_overlap("held", some)), F.lit(True)))
        .groupBy("doc_id", "license")
        .agg(
            F.max("containment").alias("containment"),
            F.max_by(F.greatest(F.col("slot") * F.col("reach"), F.lit(0)), "containment").alias("first_word"),
        )
    )
