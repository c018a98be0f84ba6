"""Find licence statements in documents by their likeness to template texts.

Texts are reduced to lower-case words and compared by the Dice coefficient of their
word pairs: twice the shared pairs over all pairs of both. A statement may begin and
end at any word. Only texts with one of a template's telling pairs can hold it, and
the best run of words begins and ends with shared pairs, so only those are compared.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir

# Short licence statements as they stand in files and on pages; identifiers are those of the SPDX list.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("ISC", "Licensed under the ISC License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
)


# Words too common to tell a licence by.
COMMON = frozenset("a all and any are as at be by for free in is it of on or that the this to under use with you your".split())


def normalised(text: Column) -> Column:
    """Lower-case words without the signs of ASCII, line breaks among them, joined by one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))


def template_pairs(template: str) -> Counter[str]:
    """How often each pair of neighbouring words stands in a template."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", template.lower())
    return Counter(map(" ".join, zip(words, words[1:])))


def telling_pairs(pairs: Counter[str], least: float) -> list[str]:
    """Pairs of which every text that is like the template enough has at least one, the less common ones first."""
    # a run of words shares the most for its size if it is nothing but shared pairs
    spare = pairs.total() - ceil(pairs.total() * least / (2 - least) - 1e-9)
    chosen, covered = [], 0
    for pair in sorted(pairs, key=lambda pair: (sum(word in COMMON for word in pair.split()), -len(pair), pair)):
        if covered <= spare:
            chosen.append(pair)
            covered += pairs[pair]
    return chosen


def holds_any(text: Column, pairs: set[str]) -> Column:
    """Whether one of the word pairs stands in a text, whatever signs part the words."""
    follow: dict[str, list[str]] = {}
    for first, second in sorted(pair.split(" ") for pair in pairs):
        follow.setdefault(first, []).append(second)
    options = "|".join(f"{first}[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+(?:{'|'.join(seconds)})" for first, seconds in follow.items())
    return F.lower(text).rlike(f"(?<![a-z0-9])(?:{options})")


def statements(texts: DataFrame, templates, least: float) -> DataFrame:
    """``(row, license, score, start, stop)``: runs of ``words`` that are like a template enough, the best for each start."""
    counted = [(name, template_pairs(template)) for name, template in templates]
    entries = [
        F.struct(
            F.lit(pair).alias("pair"), F.lit(number).alias("template"), F.lit(name).alias("license"),
            F.lit(times).alias("times"), F.lit(pairs.total()).alias("own"),
            F.lit(floor(pairs.total() * (2 - least) / least + 1e-9)).alias("longest"),
        )
        for number, (name, pairs) in enumerate(counted)
        for pair, times in pairs.items()
    ]
    table = texts.sparkSession.range(1).select(F.inline(F.array(*entries)))
    count = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", F.lit(1), count), F.slice("words", F.lit(2), count), lambda a, b: F.concat_ws(" ", a, b))
    shared = texts.select("row", F.posexplode(pairs).alias("at", "pair")).join(F.broadcast(table), "pair")
    # a pair counts as often as the template has it: not if that many equal ones stand before it in the run
    same = Window.partitionBy("row", "template", "pair").orderBy("at")
    before = F.coalesce(*[F.when(F.col("times") == n, F.lag("at", n).over(same)) for n in sorted({n for _, p in counted for n in p.values()})], F.lit(-1))
    along = Window.partitionBy("row", "template").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(along) > F.col("longest") - F.col("own") + 1, F.lit(False))
    parts = (
        shared.withColumn("before", before)
        .withColumn("apart", apart.cast("int"))
        .withColumn("part", F.sum("apart").over(along))
        .groupBy("row", "template", "license", "own", "longest", "part")
        .agg(F.sort_array(F.collect_list(F.struct("at", "before"))).alias("hits"))
        .where(F.size("hits") >= F.col("own") * (least / (2 - least)) - 1e-9)
    )

    def best_from(start: Column, nth: Column) -> Column:
        inside = F.filter(
            F.slice("hits", nth + 1, F.col("longest")),
            lambda hit: (hit["at"] < start["at"] + F.col("longest")) & (hit["before"] < start["at"]),
        )
        scored = F.transform(
            inside,
            lambda hit, more: F.struct(
                (2.0 * (more + 1) / (F.col("own") + hit["at"] - start["at"] + 1)).alias("score"),
                start["at"].alias("start"),
                (hit["at"] + 2).alias("stop"),
            ),
        )
        return F.array_max(scored)

    found = parts.select("row", "license", F.explode(F.transform("hits", best_from)).alias("run"))
    return found.select("row", "license", "run.*").where(F.col("score") >= least)


def clearest(found: DataFrame) -> DataFrame:
    """Of statements that overlap, keep the one most like its template; among equals the longest, then the first."""
    earlier = Window.partitionBy("row").orderBy("start", "stop", "license").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row").orderBy("start", "stop", "license").rowsBetween(Window.unboundedPreceding, 0)
    fresh = F.coalesce(F.col("start") >= F.max("stop").over(earlier), F.lit(True)).cast("int")
    run = F.struct((-F.col("score")).alias("minus"), (F.col("start") - F.col("stop")).alias("size"), "start", "stop", "license")
    groups = (
        found.withColumn("fresh", fresh)
        .withColumn("group", F.sum("fresh").over(upto))
        .groupBy("row", "group")
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )
    kept = F.aggregate(
        "runs",
        F.slice("runs", 1, 0),
        lambda kept, run: F.when(
            F.exists(kept, lambda other: (other["start"] < run["stop"]) & (run["start"] < other["stop"])), kept
        ).otherwise(F.concat(kept, F.array(run))),
    )
    return groups.select("row", F.inline(kept))


def find_licenses(documents: DataFrame, templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """``(doc_id, license, score, passage)``: the licences that a document states, each with its clearest passage.

    A passage is any run of words whose Dice coefficient with a template is ``least``
    or more, wherever it stands and however its lines are broken or marked. Of
    passages that overlap, the one most like its template counts. Among a licence's
    equally clear passages the first in order of text is given. A licence with several
    templates is reported once. Null and empty texts hold no licence. Rows with the
    same ``doc_id`` are put together. Other columns are not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    telling = {pair for _, template in templates for pair in telling_pairs(template_pairs(template), least)}
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    texts = texts.where(holds_any(F.col("text"), telling)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.split(normalised(F.col("text")), " ").alias("words")
    )
    texts = texts.checkpoint()  # row numbers must stay the same for the join below
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("stop") - F.col("start")), " ").alias("passage")
    return (
        clearest(statements(texts, templates, least))
        .join(texts, "row")
        .select("doc_id", "license", "minus", passage)
        .groupBy("doc_id", "license")
        .agg(F.min(F.struct("minus", "passage")).alias("best"))
        .select("doc_id", "license", (-F.col("best.minus")).alias("score"), "best.passage")
    )


def license_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement found in the documents, with its likeness to the template."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
