"""License notices in texts: MinHash bands retrieve templates, shingle containment verifies them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlens.functions.joins import broadcast_if_small
from mirrorlens.llm.expressions import let

WIDTH = 5
PERCENT = 75
# Minima compared, each a band of its own. A window whose similarity with a
# template is 0.5 or more shares one with probability 1 - 0.5 ** 16 (0.99998).
BANDS = 16
CELL = 64  # words; matches are compared with those that share a cell with them

# Usual license notices, as they stand in texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-or-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files",
    "AGPL-or-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
    "as published by the Free Software Foundation",
    "AGPL-3.0-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of "
    "works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "BSL-1.0-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
    "software and accompanying documentation covered by this license",
    "CC-BY-NC-4.0-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "EPL": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "EPL-text": "The accompanying program is provided under the terms of this Eclipse Public License (\"Agreement\"). Any use, "
    "reproduction or distribution of the program constitutes recipient's acceptance of this agreement.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "ISC-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-or-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
    "as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
    "held liable for any damages arising from the use of this software.",
}
# Names that follow one of the usual openings in a sentence. The GNU licenses let the
# reader choose any version where none is named.
OPENINGS = ("licensed under the", "released under the", "distributed under the", "available under the", "under the terms of the")
NAMES = {
    "AGPL-or-later": ("GNU Affero General Public License", "GNU AGPL"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License"),
    "BSL-1.0": ("Boost Software License",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 license"),
    "EPL": ("Eclipse Public License",),
    "GPL-or-later": ("GNU General Public License", "GNU GPL"),
    "ISC": ("ISC License",),
    "LGPL-or-later": ("GNU Lesser General Public License", "GNU LGPL"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License", "MPL 2.0"),
    "Zlib": ("zlib License",),
}


def notices(spark: SparkSession) -> DataFrame:
    """The usual notices, sentences and whole license texts as rows (license, text)."""
    sentences = [(license, f"{o} {name}") for license, names in NAMES.items() for name in names for o in OPENINGS]
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))]
    return spark.createDataFrame([*NOTICES.items(), *sentences, *texts], "license string, text string")


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """Hashes of all five-word runs of a text, in order; none for fewer words."""
    starts = lambda words: F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: i <= F.size(words) - WIDTH)
    run = lambda words, i: F.xxhash64(*(F.get(words, i + k) for k in range(WIDTH)))
    return let(_words(text), lambda words: F.transform(starts(words), lambda i: run(words, i)))


def _minimum(shingles: Column, band: Column) -> Column:
    return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, band)))


def _beaten(match: Column, matches: Column) -> Column:
    """Whether another license matches better where ``match`` is: a higher percentage, or as high for a longer template."""

    def better(other: Column) -> Column:
        common = F.least(match["last"], other["last"]) - F.greatest(match["first"], other["first"]) + 1
        shorter = F.least(match["last"] - match["first"], other["last"] - other["first"]) + 1
        rank = lambda m: F.struct(m["percent"], m["n"])
        return (other["license"] != match["license"]) & (2 * common > shorter) & (rank(other) > rank(match))

    return F.exists(matches, better)


def _matches(template: Column) -> Column:
    """Where a text holds a template, from its columns ``shingles`` and ``places`` (of seeds)."""
    n = template["n"]
    step = F.floor(n / 2) + 1
    window = lambda start: F.slice("shingles", start.cast("int") + 1, (n + step - 1).cast("int"))

    def colliding(places: Column, band: Column) -> Column:
        """Starts of the windows whose minimum in this band is the template's."""
        hits = F.filter(places, lambda p: p["shingle"] == F.get(template["seeds"], band))
        earliest = lambda at: F.greatest(F.lit(0), F.ceil((at - n - step + 2) / step))
        turns = F.transform(hits, lambda p: F.sequence(earliest(p["at"]), F.floor(p["at"] / step)))
        starts = F.transform(F.array_distinct(F.flatten(turns)), lambda turn: turn * step)
        return F.filter(starts, lambda start: _minimum(window(start), band) == F.get(template["minima"], band))

    def match(start: Column, content: Column, shared: Column) -> Column:
        place = lambda shingle: start + F.array_position(content, shingle)
        return F.struct(
            template["license"].alias("license"),
            n.alias("n"),
            F.size(shared).alias("found"),
            F.floor(100 * F.size(shared) / n).cast("int").alias("percent"),
            start.alias("start"),
            place(F.get(shared, F.lit(0))).alias("first"),
            place(F.element_at(shared, -1)).alias("last"),
        )

    own = F.filter("places", lambda p: F.array_contains(template["seeds"], p["shingle"]))
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    starts = let(own, lambda places: F.array_distinct(F.flatten(F.transform(bands, lambda band: colliding(places, band)))))
    # Shared shingles stand in the order of the window.
    compare = lambda start: let(
        window(start), lambda w: let(F.array_intersect(w, template["wanted"]), lambda shared: match(start, w, shared))
    )
    return F.filter(F.transform(starts, compare), lambda m: m["percent"] >= PERCENT)


def license_scan(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """License notices found in the texts: (doc_id, license, word, percent).

    ``templates`` holds (license, text). ``word`` is where the best matching
    window starts, counted in words from 0, and ``percent`` the share of the
    template's distinct 5-word shingles in that window, at least 75. Where
    several licenses match one place, only the best match there counts. Of several
    templates of one license, the one with the most shingles found is reported.

    A template of n shingles is sought in windows of n + n/2 shingles that start
    every n/2 + 1, so each occurrence lies in one whole. Window and template are
    compared exactly where one of their MinHash bands is equal. That needs the
    template's own smallest shingle of that band inside the window, so windows
    are only formed around those; all other windows cannot collide.

    A text's windows are compared inside its own row and leave as positions
    only. Places are compared in cells of ``CELL`` words, so a text may hold
    thousands of notices.

    Templates under five words find nothing. Null and empty texts have no
    notices. Repeated document rows give one result row for each license; rows
    with one doc_id (or none) but different texts are scanned on their own.
    """
    bands = range(BANDS)
    known = (
        templates.select("license", F.array_distinct(_shingles(F.coalesce("text", F.lit("")))).alias("wanted"))
        .where("size(wanted) > 0")
        .withColumn("minima", F.array(*(_minimum(F.col("wanted"), F.lit(k)) for k in bands)))
    )
    holds = lambda k: F.filter("wanted", lambda x: F.xxhash64(x, F.lit(k)) == F.col("minima")[k])[0]
    known = broadcast_if_small(known.withColumn("seeds", F.array(*(holds(k) for k in bands))))
    seeds = known.select(F.array_distinct(F.flatten(F.collect_list("seeds"))).alias("all_seeds"))
    table = known.select(F.collect_list(F.struct("license", F.size("wanted").alias("n"), "wanted", "minima", "seeds")).alias("known"))

    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("of_text"), _shingles(text).alias("shingles"))
    hits = texts.join(F.broadcast(seeds)).where(F.arrays_overlap("shingles", "all_seeds"))
    hits = hits.withColumn("present", F.array_intersect("shingles", "all_seeds")).drop("all_seeds")
    places = F.filter(
        F.transform("shingles", lambda x, at: F.struct(at.alias("at"), x.alias("shingle"))),
        lambda p: F.array_contains(F.col("present"), p["shingle"]),
    )
    near = F.filter("known", lambda t: F.arrays_overlap(t["seeds"], F.col("present")))
    matches = (
        hits.withColumn("places", places)
        .join(F.broadcast(table))
        .select("doc_id", "of_text", F.explode(F.flatten(F.transform(near, _matches))).alias("m"))
    )
    cells = matches.withColumn("cell", F.explode(F.sequence(F.floor(F.col("m.first") / CELL), F.floor(F.col("m.last") / CELL))))
    return (
        cells.groupBy("doc_id", "of_text", "cell")
        .agg(F.collect_set("m").alias("all"))
        .select("doc_id", "of_text", F.explode(F.transform("all", lambda m: F.struct(m.alias("m"), _beaten(m, F.col("all")).alias("beaten")))).alias("x"))
        .groupBy("doc_id", "of_text", "x.m")
        .agg(F.max("x.beaten").alias("beaten"))
        .where("not beaten")
        .groupBy("doc_id", "of_text", "m.license")
        .agg(F.max(F.struct("m.found", "m.percent", (-F.col("m.start")).alias("start"))).alias("best"))
        .select("doc_id", "license", (-F.col("best.start")).alias("word"), "best.percent")
    )
