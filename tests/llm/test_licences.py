"""Licence notices are found in ordinary text, and ordinary text is left alone."""

from __future__ import annotations

from corpus_rows import prose

from shoplake.llm import licences
from shoplake.llm.licence_texts import NOTICES, TITLES


def test_notices_are_found(spark):
    rows = [(i, prose(i, 120)) for i in range(300)]
    want = {}
    for n, (family, notices) in enumerate(NOTICES.items()):
        rows.append((1000 + n, f"{prose(500 + n, 60)}\n{notices[-1]}\n{prose(600 + n, 40)}"))
        want[1000 + n] = [family]
    rows += [(2000, None), (2001, ""), (2002, f"{NOTICES['MIT'][-1]}\n{NOTICES['GPL'][-1]}")]
    want[2002] = ["GPL", "MIT"]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: found for i, found in got.items() if found} == want and len(got) == len(rows)


def test_titles_and_tags_are_found(spark):
    rows = [(i, prose(i, 120)) for i in range(100)]
    want = {1000 + n: (family, title) for n, (family, title) in enumerate((f, t) for f, titles in TITLES.items() for t in titles)}
    rows += [(i, f"# {title}\n{prose(i, 40)}") for i, (_, title) in want.items()]
    rows += [(2000, "// SPDX-License-Identifier: GPL-2.0-or-later"), (2001, "the licence of a driver from mit")]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: found for i, found in got.items() if found} == {i: [family] for i, (family, _) in want.items()} | {2000: ["GPL"]}


def test_mentions_are_no_notices(spark):
    gpl = "\n".join([
        "This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.",
    ])
    bsd = f"Copyright (c) 2020, The Authors. All rights reserved.\n{NOTICES['BSD'][-1]}"
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted, "
           "provided that the above copyright notice\nand this permission notice appear in all copies.")
    cases = [
        ("We do not use code under the GNU General Public License", []), ("The sign said \"all rights reserved\", which nobody had read.", []),
        (bsd, ["BSD"]), (gpl, ["GPL"]), (isc, ["ISC"]), ("Copyright 2020 The Authors. All rights reserved.", ["proprietary"]),
    ]
    rows = [(i, prose(i, 120)) for i in range(100)] + [(1000 + i, text) for i, (text, _) in enumerate(cases)]
    got = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[1000 + i] for i in range(len(cases))] == [want for _, want in cases]
    assert not any(got[i] for i in range(100))


def test_copies_do_not_change_the_verdict(spark):
    rows = [(i, prose(i, 120)) for i in range(100)]
    rows += [(1000, f"{prose(500, 60)}\n{NOTICES['MIT'][0]}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    copies = spark.createDataFrame(rows[:3] * 40 + rows[-1:] * 40, docs.schema)
    found = [{(r.doc_id, n.place, n.family, round(n.probability, 9)) for r in licences.find_licences(d).collect() for n in r.notices or []}
             for d in (docs, docs.unionByName(copies))]
    assert found[0] == found[1] and len(found[0]) == 1


def test_odd_and_empty_tables(odd_docs, odd_rows, no_docs):
    got = licences.find_licences(odd_docs).collect()
    assert len(got) == len(odd_rows) and not any(r.licences for r in got)
    assert licences.find_licences(no_docs).count() == 0
