"""License notices in documents, found by MinHash over text windows; built-in Spark functions only.

Templates and documents are sets of word shingles. Documents are read in
overlapping windows of twice a template's length, so a notice always lies whole in
one. A window and the notice in it are then at least 0.2 alike, and with ``BANDS``
bands of one hash each they share a band with probability above 0.999999. A
shared band only suggests a template: it counts if the window holds enough of the
template's shingles.

A window can share a band only if it holds the very shingle that is smallest in
the template. Windows without any of these shingles are never formed, which
changes no result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 64

#: Customary notices, short wordings and license texts. Of texts longer than a page, a passage that only they hold.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "ISC": [
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License version 2",
        "GNU General Public License v2",
        "GNU General Public License v2.0",
        "under the GPLv2",
        "SPDX-License-Identifier: GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License version 3",
        "GNU General Public License v3",
        "GNU General Public License v3.0",
        "under the GPLv3",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License version 3",
        "GNU Lesser General Public License v3",
        "under the LGPLv3",
        "SPDX-License-Identifier: LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below.",
    ],
    "BSD-2-Clause": [
        "under the BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
} | {
    f"CC-{code}-4.0": [
        f"Licensed under CC {code} 4.0.",
        f"under CC {code} 4.0",
        f"SPDX-License-Identifier: CC-{code}-4.0",
        f"licensed under a Creative Commons {name} 4.0 International License",
        f"Creative Commons {name} 4.0 International",
        f"You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International "
        "Public License",
    ]
    for code, name in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-NC": "Attribution-NonCommercial",
    }.items()
} | {"proprietary": ["All rights reserved."]}


def templates(spark: SparkSession) -> DataFrame:
    rows = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(rows, "license string, notice string")


def words(text: Column) -> Column:
    """Letters and digits in lower case; all else separates words."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order."""
    places = F.sequence(F.lit(0), F.size(tokens) - length)
    hashes = F.transform(places, lambda i: F.xxhash64(*[tokens[i + k] for k in range(length)]))
    return F.when(F.size(tokens) >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def telling_words(tokens: list[str], length: int, containment: float) -> set[str]:
    """Long words of a notice, at least one of which is in every text that holds enough of its shingles."""
    runs = {tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)}
    chosen: set[str] = set()
    for word in sorted(set(tokens), key=lambda w: (-len(w), w)):
        chosen.add(word)
        if sum(not chosen.isdisjoint(run) for run in runs) > (1 - containment) * len(runs) + 1e-9:
            break
    return chosen


def smallest(hashes: Column) -> Column:
    """For each band the smallest rehashed shingle, with the shingle itself."""
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    return F.transform(
        bands,
        lambda band: F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, band).alias("value"), h.alias("shingle")))),
    )


def scan(
    docs: DataFrame,
    notices: DataFrame,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, license, containment, start): each notice found in each document, once, where it fits best.

    ``notices`` (license, notice) is a short list that the caller writes; ``start``
    is the word the notice starts at. Notices shorter than a shingle are one shingle.
    Null and empty texts match nothing. Rows that repeat an id are one document;
    null ids are kept. Empty tables give no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    listed = notices.select("license", words(F.col("notice")).alias("words")).where(F.size("words") > 0)
    lengths = [r[0] for r in listed.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("n")).distinct().collect()]
    found = []
    for length in sorted(lengths):
        own = listed.where(F.least(F.size("words"), F.lit(SHINGLE)) == length)
        own = own.select(
            "license",
            F.array_distinct(shingles(F.col("words"), length)).alias("shingles"),
            "words",
        )
        span = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
        rows = own.select("license", "shingles", "words", span.alias("span"), smallest(F.col("shingles")).alias("bands")).collect()
        known = spark.createDataFrame(
            [(r["license"], r["shingles"], r["span"], b, v["value"]) for r in rows for b, v in enumerate(r["bands"])],
            "license string, shingles array<long>, of_span int, of_band int, of_value long",
        )
        rare = sorted({v["shingle"] for r in rows for v in r["bands"]})
        spans = sorted({r["span"] for r in rows})

        # Single words are cheaper to look for than shingles.
        marks = sorted(set().union(*[telling_words(r["words"], length, containment) for r in rows]))
        marked = F.exists(F.array(F.lower(text_col)), lambda text: reduce(or_, [F.contains(text, F.lit(w)) for w in marks]))
        hashed = docs.where(marked).select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
        hashed = hashed.select("id", shingles(F.col("words"), length).alias("hashes"))
        hits = F.filter(F.transform("hashes", lambda h, i: F.when(h.isin(rare), i)), lambda i: i.isNotNull())
        # explode_outer keeps the plan from testing the hits, and so computing them, a second time.
        starts = F.array_distinct(
            F.flatten(
                F.transform(
                    hits,
                    lambda i: F.flatten(
                        F.array(*[
                            F.array(
                                F.struct(F.lit(s).alias("span"), (F.floor(i / s) * s).cast("int").alias("start")),
                                F.struct(F.lit(s).alias("span"), F.greatest(F.floor(i / s) * s - s, F.lit(0)).cast("int").alias("start")),
                            )
                            for s in spans
                        ])
                    ),
                )
            )
        )
        windows = hashed.select("id", "hashes", F.explode_outer(starts).alias("at")).where("at is not null")
        windows = windows.select("id", "at.*", F.slice("hashes", F.col("at.start") + 1, F.col("at.span") * 2).alias("window"))
        banded = windows.select("*", F.posexplode(smallest(F.col("window"))["value"]).alias("band", "value"))
        alike = banded.join(
            F.broadcast(known),
            (F.col("span") == F.col("of_span")) & (F.col("band") == F.col("of_band")) & (F.col("value") == F.col("of_value")),
        )
        common = F.array_intersect("window", "shingles")
        held = F.size(common) / F.size("shingles")
        at = F.col("start") + F.array_position("window", common[0]) - 1
        alike = alike.select("id", "license", held.alias("containment"), F.when(held > 0, at).alias("start"), F.size("shingles").alias("size"))
        found.append(alike.where(F.col("containment") >= containment))
    everything = reduce(DataFrame.union, found)
    # Where notices begin at the same word, the one that fits best and is longest is meant.
    fits = F.max(F.struct("containment", "size", "license")).alias("best")
    placed = everything.groupBy("id", "start").agg(fits)
    first = F.max(F.struct("best.containment", (-F.col("start")).alias("start"))).alias("found")
    return placed.groupBy("id", F.col("best.license").alias("license")).agg(first).select(
        F.col("id").alias(id_col), "license", F.col("found.containment").alias("containment"), (-F.col("found.start")).alias("start")
    )
