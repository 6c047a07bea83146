"""License notices: planted ones are found, other texts stay clean."""

import random

from blotter.llm.licenses import TEMPLATES, find_licenses


def test_planted_notices(spark):
    """Invented words around each notice, with its case and marks changed."""
    notices = [(name, line.replace("...", "by the Free Software Foundation, either")) for name, lines in TEMPLATES.items() for line in lines.splitlines()]
    rng = random.Random(6)
    filler = lambda: " ".join(rng.choices(["the", "under", "license", "version", "open", "tree", "été", "of"], k=rng.randint(0, 60)))
    rows = [(i, f"{filler()}\n{rng.choice([str.upper, str.lower, str])(notice)}. {filler()}") for i, (_, notice) in enumerate(notices * 12)]
    rows += [(10_000 + i, filler()) for i in range(150)] + [(20_000, None), (20_001, ""), (20_002, "word"), (20_003, "tree " * 50_000)]
    found = find_licenses(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, license int").repartition(4)).collect()
    got = {(r.doc_id, r.license) for r in found}
    missed = [name for i, (name, _) in enumerate(notices * 12) if (i, name) not in got]
    assert not missed, missed
    assert all(r.doc_id < 10_000 and r.contained >= 0.9 and r.n_places > 0 for r in found)


def test_usual_wordings(spark):
    """Each text names one license and is not taken for a related one."""
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = [
        ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("GPL-3.0", gnu.format("General Public", 3)),
        ("GPL-2.0", gnu.format("General Public", 2)),
        ("LGPL-2.1", gnu.format("Lesser General Public", 2.1)),
        ("LGPL-3.0", gnu.format("Lesser General Public", 3)),
        ("AGPL-3.0", gnu.format("Affero General Public", 3)),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted, provided that"),
        ("CC-BY-NC-4.0", "This work is available under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("Apache-2.0", "Distributed under the terms of the Apache License 2.0."),
        ("MIT", "widgets 1.2 (license: MIT), all rights reserved"),
        ("MIT", "An MIT-licensed parser for small grammars."),
        ("GPL-3.0", "name: widgets\nlicense: GPLv3\n"),
        ("GPL-3.0", "You may share it under the GNU GPL, version 3 or later."),
        ("BSD", "Released under the New BSD License."),
        ("CC-BY-SA-3.0", "Photo: A. Nobody, CC-BY-SA 3.0"),
        ("CC-BY-2.5", "Text under Creative Commons Attribution 2.5, pictures not included."),
        ("CC0-1.0", "To the extent possible, CC0 1.0 Universal applies to the data."),
        ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file)"),
        ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ]
    found = find_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_empty_table_and_odd_ids(spark):
    schema = "doc_id long, text string"
    assert find_licenses(spark.createDataFrame([], schema)).count() == 0
    rows = find_licenses(spark.createDataFrame([(None, "Released under the MIT License."), (1, "x")], schema)).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(None, "MIT")]
