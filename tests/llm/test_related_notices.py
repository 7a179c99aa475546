"""Related licences under their own names, and short documents in full sequences."""

from __future__ import annotations

from tallyspark.llm import jobs, licenses, packing
from tallyspark.session import read_table

DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES.'


def _gnu(name: str, version: str) -> str:
    return (
        f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
        f"Software Foundation; either version {version} of the License, or (at your option) any later version. This program is distributed in "
        f"the hope that it will be useful, but WITHOUT ANY WARRANTY. See the {name} for more details."
    )


TEXTS = {
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "BSD-2-Clause": BSD + DISCLAIMER,
    "BSD-3-Clause": BSD + THIRD + DISCLAIMER,
    "ISC": f"{USE}, provided that the above copyright notice and this permission notice appear in all copies. {WARRANTY}",
    "0BSD": f"{USE}. {WARRANTY}",
}


def test_related_licences_keep_their_names(spark):
    filler = " ".join(f"word{i}" for i in range(70))
    rows = [(i, f"{filler[: 90 * i]} {text} {filler}") for i, text in enumerate(TEXTS.values())]
    rows.append((len(rows), f"{TEXTS['GPL-2.0']} {filler} {TEXTS['AGPL-3.0']}"))
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {*enumerate(TEXTS), (len(TEXTS), "GPL-2.0"), (len(TEXTS), "AGPL-3.0")}


def test_a_notice_within_another_is_found_as_well(spark):
    own = spark.createDataFrame([("short", "one two three four five six"), ("long", "one two three four five six seven eight")], "license string, text string")
    docs = spark.createDataFrame([(1, "zero one two three four five six seven eight nine")], "doc_id long, text string")
    assert {r.license for r in licenses.find_licenses(docs, own).collect()} == {"short", "long"}


def test_very_short_documents_fill_their_sequences():
    examples = (packing.Example(i, bytes(4 * (5 + i % 11))) for i in range(20_000))
    lengths = [sum(n for _, _, n in sequence) for sequence in packing.pack(examples, packing.Limits())]
    padding = sum(4096 - n for n in lengths if n & (n - 1))
    assert max(lengths) <= 4096 and padding < 0.01 * sum(lengths)


def test_filtered_and_trimmed_documents_keep_their_columns(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    kept, trimmed = jobs.documents_of_quality(spark, small_dir), jobs.documents_without_shared_passages(spark, small_dir)
    assert kept.columns == trimmed.columns == docs.columns
    assert 0 < kept.count() < docs.count() == trimmed.count()
    assert kept.exceptAll(docs).isEmpty()
