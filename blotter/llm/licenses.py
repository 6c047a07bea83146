"""License notices in texts, by MinHash bands over overlapping windows.

A notice is a set of two-word shingles. Windows of 12 shingles, a new one every
4, have one band for each of 20 minimum hashes, taken over the shingles that
occur in any template; sharing one with a template retrieves it. A window that
holds a third of what it and the template have together does so with a
probability above 0.999. The match is then confirmed: most of the template's
shingles must stand together in the text, in a stretch of the template's length.

All steps are Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import stored



def _gnu(name: str, version: str, short: str) -> str:
    """Titles, file header and usual declarations of a GNU license."""
    major = version.removesuffix(".0")
    return f"""{name} version {major}
        {name} v{major}
        {name} {major}
        {name} as published ... version {major} of
        version {major} of the {name}
        {short} v{major}
        {short} version {major}
        {short} {version}
        GNU {short}v{major}
        the {short}v{major}
        License: {short}v{major}"""


def _creative_commons(kind: str, name: str, version: str) -> str:
    return f"""CC {kind} {version}
        Creative Commons {name} {version}
        {name} {version} International
        {name} {version} Unported
        creativecommons.org/licenses/{kind}/{version}"""


CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# How each license is declared, one notice a line: its title or header, the opening
# of its text, usual short forms and its SPDX line. "..." stands for a few words.
# Notices of under ten word pairs must be there in full, so versions aren't mixed up.
TEMPLATES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3.0", "AGPL"),
    "Apache-2.0": """Apache License, Version 2.0
        Apache License 2.0
        Apache License v2
        Apache 2.0
        Apache 2 License""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted
        BSD License
        BSD licensed
        BSD-style license
        License: BSD
        BSD 2-Clause
        BSD 3-Clause
        2-clause BSD
        3-clause BSD
        SPDX-License-Identifier: BSD""",
    "BSL-1.0": """Boost Software License, Version 1.0
        Boost Software License 1.0
        SPDX-License-Identifier: BSL-1.0""",
    "CC0-1.0": """CC0 1.0
        License: CC0
        Creative Commons Zero
        creativecommons.org/publicdomain/zero/1.0""",
    "EPL-1.0": """Eclipse Public License, Version 1.0
        Eclipse Public License v1.0
        Eclipse Public License 1.0
        EPL 1.0""",
    "EPL-2.0": """Eclipse Public License, Version 2.0
        Eclipse Public License v2.0
        Eclipse Public License 2.0
        EPL 2.0""",
    "GPL-2.0": _gnu("GNU General Public License", "2.0", "GPL"),
    "GPL-3.0": _gnu("GNU General Public License", "3.0", "GPL"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
        Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted
        ISC License
        ISC licensed
        License: ISC
        SPDX-License-Identifier: ISC""",
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "LGPL"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3.0", "LGPL"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        MIT License
        MIT licensed
        License: MIT
        SPDX-License-Identifier: MIT""",
    "MPL-2.0": """Mozilla Public License, v. 2.0
        Mozilla Public License, Version 2.0
        Mozilla Public License 2.0
        MPL 2.0""",
    "Unlicense": """This is free and unencumbered software released into the public domain
        The Unlicense
        License: Unlicense
        SPDX-License-Identifier: Unlicense""",
} | {
    f"CC-{kind}-{version}": _creative_commons(kind, name, version)
    for kind, name in CREATIVE_COMMONS.items()
    for version in ("2.0", "2.5", "3.0", "4.0")
}
BANDS, WINDOW, STEP = 20, 12, 4
LEAST_CONTAINED = 0.9
GAP = 8  # word pairs that "..." may stand for


def _words(text: Column) -> Column:
    """Lower-case runs of letters a-z and digits; the first or last may be empty."""
    return F.split(F.lower(text), "[^a-z0-9]+")


def _shingles(words: str | Column) -> Column:
    """Hashes of each pair of neighbouring words."""
    rest = F.size(words) - 1
    return F.when(rest > 0, F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.xxhash64(a, b)))


def _bands(shingles: Column) -> Column:
    return F.array(*(F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, F.lit(band)).alias("low"), s.alias("shingle")))) for band in range(BANDS)))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find license notices in whole texts.

    ``templates`` maps a license to its notices, one a line (a few thousand at
    most; at least two words each). Returns a row per document and license found: the id,
    ``license``, ``contained`` (share of a notice's shingles that stand
    together, 0.9 or more) and ``n_places`` (windows that hold it). A notice that
    is part of another one found with more words in the same place is still
    reported.

    Null and empty texts hold none. Rows repeating an id count together; a null
    id is an id of its own. Other columns are ignored.

    A window can share a band only if it holds the shingle that is the
    template's minimum there, so texts and windows without any such shingle are
    passed over first; no match is lost by that.
    """
    spark = docs.sparkSession
    notices = [(name, line) for name, lines in (templates or TEMPLATES).items() for line in lines.splitlines()]
    known = spark.createDataFrame(notices, "license string, notice string").withColumn("parts", F.split("notice", r"\.\.\."))
    pairs = F.transform("parts", lambda part: F.coalesce(_shingles(F.array_remove(_words(part), "")), F.expr("cast(array() as array<long>)")))
    known = known.select("license", F.flatten(pairs).alias("pairs"), ((F.size("parts") - 1) * GAP).alias("gaps")).where("size(pairs) > 0")
    known = known.select("license", F.array_distinct("pairs").alias("notice"), (F.size("pairs") + F.col("gaps")).alias("span"))
    known = stored(known.withColumn("bands", _bands(F.col("notice"))), "license-templates")
    lowest = [r.shingle for r in known.select(F.explode("bands.shingle").alias("shingle")).distinct().collect()]
    every = [r.shingle for r in known.select(F.explode("notice").alias("shingle")).distinct().collect()]
    longest = known.agg(F.max("span")).first()[0] or 0

    rows = docs.select(F.col(id_column).alias("id"), _words(F.col(text_column)).alias("words"))
    rows = rows.select("id", _shingles("words").alias("shingles"))
    holds = lambda shingles: F.arrays_overlap(shingles, F.lit(lowest).cast("array<long>")) if lowest else F.lit(False)
    rows = stored(rows.where(holds(F.col("shingles"))), "license-texts")

    starts = F.expr(f"sequence(0, greatest(size(shingles) - {WINDOW - STEP}, 0), {STEP})")
    window = lambda at: F.slice("shingles", at + 1, WINDOW)
    around = lambda at: F.slice("shingles", F.greatest(at - longest, F.lit(0)) + 1, WINDOW + 2 * longest)
    parts = F.transform(F.filter(starts, lambda at: holds(window(at))), lambda at: F.struct(at.alias("at"), window(at).alias("window"), around(at).alias("around")))
    windows = rows.select("id", F.explode(parts).alias("part")).select("id", "part.*").withColumn("bands", _bands(F.array_intersect("window", F.lit(every).cast("array<long>"))))
    keys = windows.select("id", "at", "around", F.posexplode("bands.shingle").alias("band", "shingle"))
    shared = known.select("license", "notice", "span", F.posexplode("bands.shingle").alias("band", "shingle"))
    held = lambda shingles: F.size(F.array_intersect("notice", shingles)) / F.size("notice")
    retrieved = keys.join(shared, ["band", "shingle"]).where(held(F.col("around")) >= LEAST_CONTAINED)
    stretches = F.transform(F.sequence(F.lit(1), F.size("around")), lambda at: held(F.slice("around", at, F.col("span"))))
    found = retrieved.withColumn("contained", F.array_max(stretches)).where(F.col("contained") >= LEAST_CONTAINED)
    return found.groupBy(F.col("id").alias(id_column), "license").agg(F.max("contained").alias("contained"), F.count_distinct("at").alias("n_places"))
