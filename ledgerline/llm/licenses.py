"""Licence notices in texts, found with MinHash bands over overlapping windows.

Everything runs on Spark's built-in functions. A text is turned into hashes of five-word shingles
once. Windows over them are looked up by their smallest and largest hashes, and the exact share of a
notice's shingles around each hit decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read

#: Common notices by SPDX identifier, as their licences word them. Each is short enough that the words
#: telling it from a close licence, such as a version, weigh more than the share that may be missing.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0-only", "under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "under the GNU General Public License, version 3"),
    ("GPL-2.0-or-later", "under the GNU General Public License, version 2 or (at your option) any later version"),
    ("GPL-3.0-or-later", "under the GNU General Public License, version 3 or (at your option) any later version"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or"),
    ("LGPL-3.0-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("AGPL-3.0-or-later", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("EPL-1.0", "are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]

#: Shingles in a window, and how far the next window lies. A notice of at least WINDOW + STEP - 1
#: shingles holds a whole window wherever it stands, so an unchanged one is always found. Shorter
#: notices are looked up by single shingles, which are the windows of length 1.
WINDOW, STEP = 4, 2
SHARE = 0.8
#: An index of up to so many bands goes to every task; a larger one is shuffled.
_BROADCAST_BANDS = 20_000


def _shingled(texts: DataFrame) -> DataFrame:
    """Hashes of the five-word shingles; letters and digits make words, case is ignored."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    five = ", ".join(f"try_element_at(words, i + {k})" for k in range(5))
    hashed = texts.withColumn("words", F.filter(words, lambda w: w != ""))
    return hashed.where("size(words) >= 5").withColumn(
        "grams", F.expr(f"transform(sequence(1, size(words) - 4), i -> xxhash64({five}))")
    ).drop("words", "text")


def _bands(length: int, step: int) -> tuple[str, str]:
    """The two band values of each window of shingles: smallest hashes, and complements of the largest."""
    places = f"sequence(1, greatest(1, size(grams) - {length - 1}), {step})"
    return (
        f"transform({places}, i -> array_min(slice(grams, i, {length})))",
        f"transform({places}, i -> ~array_max(slice(grams, i, {length})))",
    )


def _with_longer(wanted: DataFrame) -> DataFrame:
    """Add to each notice the shingles of longer ones of other licences that contain it (``longer``)."""
    one = wanted.select("license_id", "wanted", F.explode("wanted").alias("gram"))
    other = one.select(F.col("license_id").alias("other_id"), F.col("wanted").alias("other"), "gram")
    inside = (
        one.join(other, "gram")
        .where("license_id <> other_id and size(other) > size(wanted)")
        .groupBy("license_id", "wanted", "other")
        .agg(F.count("*").alias("both"))
        .where("both = size(wanted)")
        .groupBy("license_id", "wanted")
        .agg(F.collect_list("other").alias("longer"))
    )
    return wanted.join(inside, ["license_id", "wanted"], "left")


def find_notices(docs: DataFrame, notices: DataFrame, share: float = SHARE) -> DataFrame:
    """Which licence notices each text holds.

    ``docs`` has ``doc_id`` and ``text``, ``notices`` has ``license_id`` and ``text``; other columns are
    ignored. A notice is found where at least ``share`` of its distinct five-word shingles stand within
    its own length, unless a longer notice of another licence that contains it stands there: "version 2 or
    any later version" isn't reported as version 2 only. Null texts, and texts or notices of fewer than five words, match nothing.

    Returns one row per document and licence: ``doc_id``, ``license_id``, ``at_word`` (the first hit,
    from 1) and ``share``.
    """
    wanted = _shingled(notices.select("license_id", "text")).withColumn("wanted", F.array_distinct("grams"))
    wanted = _with_longer(wanted)
    low, high = _bands(WINDOW, 1)
    index = wanted.withColumn(
        "bands", F.expr(f"if(size(grams) >= {WINDOW + STEP - 1}, concat({low}, {high}), grams)")
    ).select("license_id", "wanted", "longer", F.explode("bands").alias("band")).distinct()
    if index.count() <= _BROADCAST_BANDS:
        index = F.broadcast(index)

    low, high = _bands(WINDOW, STEP)
    texts = _shingled(docs.select("doc_id", "text")).withColumn("low", F.expr(low)).withColumn("high", F.expr(high))
    texts = texts.select("doc_id", "grams", F.size("low").alias("windows"), F.concat("grams", "low", "high").alias("bands"))
    # Plain explode would have Spark compute the bands twice, to leave out texts without any.
    hits = texts.select("doc_id", "grams", "windows", F.posexplode_outer("bands").alias("place", "band")).join(index, "band")
    at = f"if(place < size(grams), place, (place - size(grams)) % windows * {STEP}) + 1"

    def held(notice: str) -> str:
        near = f"slice(grams, greatest(1, at - size({notice})), 2 * size({notice}) + {WINDOW})"
        return f"size(array_intersect({notice}, {near})) / size({notice})"

    # Longer notices are looked at only where a notice is found, one row each, so that the join above
    # keeps its generated code and never holds all windows of a text at once.
    found = (
        hits.withColumn("at", F.expr(at))
        .select("doc_id", "license_id", "at", "grams", "longer", F.expr(held("wanted")).alias("share"))
        .where(F.col("share") >= share)
        .select("doc_id", "license_id", "at", "grams", "share", F.explode_outer("longer").alias("other"))
        .select("doc_id", "license_id", "at", "share", F.coalesce(F.expr(held("other")) >= share, F.lit(False)).alias("part"))
    )
    return (
        found.groupBy("doc_id", "license_id", "at")
        .agg(F.max("share").alias("share"), F.bool_or("part").alias("part"))
        .where("not part")
        .groupBy("doc_id", "license_id")
        .agg(F.min("at").alias("at_word"), F.max("share").alias("share"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    return find_notices(read(spark, data_dir, "documents"), notices)
