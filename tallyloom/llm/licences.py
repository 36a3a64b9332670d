"""Licences of files: similarity of their notices to templates, then what their folders say.

Every line of a file, every block of neighbouring lines that may hold a wrapped
notice, and the whole text of a licence file is a sparse TF-IDF vector.  One that
is close enough to a template by cosine names the file's licence.
A file without a notice of its own takes the licence of the nearest folder
above it that holds a licence file.  Everything is DataFrame operations.
"""

from __future__ import annotations

from math import log
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.joins import join_hot

FREE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
LATER = "This {} is free software; " + FREE + "; either version {} of the License, or (at your option) any later version."
# Notices of common licences, as their projects ask to put them into files, and titles that tell similar texts apart.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("AGPL-3.0", LATER.format("program", "Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-3.0", LATER.format("program", "General Public License", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", LATER.format("program", "General Public License", "2")),
    ("GPL-2.0", "This program is free software; " + FREE.format("General Public License version 2") + "."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", LATER.format("library", "Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", LATER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("proprietary", "All rights reserved."),
]
RESERVED = "proprietary"  # many licences also reserve all rights, so this counts only where no other matches
TEXTS = Path(__file__).with_name("licence_texts")
BLOCK_LINES = 10
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-][^/]*)?$"


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates, notices and full texts: licence and text."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + texts, "licence string, text string")


def _terms(text: Column) -> Column:
    """Runs of letters and digits, in lower case; an empty one may come first or last."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _literals(terms: list[str]) -> Column:
    """Terms, which hold no spaces, as one constant array."""
    return F.split(F.lit(" ".join(terms)), " ")


def _unit_vectors(terms: DataFrame, key: str, idf: DataFrame, rarest: float) -> DataFrame:
    """TF-IDF vectors of length one, a row per template term; other terms count in the length alone."""
    weighted = (terms.where("term <> ''").groupBy(key, "term").agg(F.count("*").alias("tf")).join(F.broadcast(idf), "term", "left")
                .withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(rarest))))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.where("idf is not null").join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def _telling_terms(templates: DataFrame, least_similarity: float) -> list[str]:
    """Terms of which a line must hold one to reach the similarity.

    A cosine is at most the length of the template's vector on the terms that
    both share.  So each template's heaviest terms are taken until what is left
    is too short.
    """
    by_template: dict[int, list] = {}
    for row in templates.collect():
        by_template.setdefault(row["template"], []).append((row["weight"], row["term"]))
    telling = set()
    for terms in by_template.values():
        left = sum(w * w for w, _ in terms)
        for weight, term in sorted(terms, reverse=True):
            if left < least_similarity**2 - 1e-9:
                break
            telling.add(term)
            left -= weight * weight
    return sorted(telling)


def _likely_parts(rows: DataFrame, is_licence_file: Column, telling: Column, most_terms: int) -> DataFrame:
    """Lines and blocks of lines with a telling term, and whole texts of licence files, as path, part and terms."""
    tells = lambda text: F.arrays_overlap(_terms(text), telling)
    lines = (rows.withColumn("whole", is_licence_file).where(F.col("whole") | tells(F.col("text")))
             .select("path", "whole", F.transform(F.split("text", "\n"), lambda line: F.array_join(_terms(line), " ")).alias("lines")))
    numbers = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: tells(F.element_at("lines", i)))
    starts = lines.withColumn("starts", F.array_distinct(F.flatten(F.transform(numbers, lambda i: F.sequence(F.greatest(i - BLOCK_LINES + 1, F.lit(1)), i)))))
    block = lambda of, whole: F.struct(of.alias("lines"), F.lit(whole).alias("whole"))
    blocks = F.transform("starts", lambda i: block(F.slice("lines", i, BLOCK_LINES), False))
    texts = F.when(F.col("whole"), F.array(block(F.array(F.array_join("lines", " ")), True)))
    given = starts.select("path", F.explode(F.concat(blocks, F.coalesce(texts, F.slice(blocks, 1, 0)))).alias("block"))
    parts = given.select("path", "block", F.explode(F.sequence(F.lit(1), F.size("block.lines"))).alias("size")).select(
        "path", "size", "block.whole", F.array_join(F.slice("block.lines", F.lit(1), F.col("size")), " ").alias("part"))
    return parts.withColumn("terms", F.split("part", " ")).where(
        F.col("whole") | (F.arrays_overlap("terms", telling) & ((F.col("size") == 1) | (F.size("terms") <= most_terms)))).select("path", "part", "terms")


def find_licences(files: DataFrame, templates: DataFrame | None = None, path_col: str = "path", text_col: str = "text",
                  least_similarity: float = 0.75) -> DataFrame:
    """The licence of every file, and where it comes from.

    Returns a row per path: path_col, licence, found (``notice``, ``folder`` or
    null), similarity of the file's own notice to its template, and licence_path,
    the licence file whose folder decided.  The closest notice of a file counts;
    ties go to the smaller licence name.  ``proprietary`` counts only where no
    other licence matches.

    Whole texts are searched.  Null and empty texts have no notice, and a null
    path has no folder.  A path that stands in several rows is one file with all
    their texts.  An empty table gives no rows.  ``templates`` (licence, text)
    are few, as the built-in ones are; term statistics come from all files.
    Templates of one line are notices, found also where they are wrapped over up
    to ten lines; those of several lines are full texts, for licence files.
    """
    spark = files.sparkSession
    given = (notice_templates(spark) if templates is None else templates).select("licence", "text").distinct().orderBy("licence", "text").collect()
    numbered = spark.createDataFrame([(i, *row) for i, row in enumerate(given)], "template int, licence string, text string")
    words = numbered.select("template", F.explode(_terms(F.col("text"))).alias("term"))
    vocabulary = sorted(row["term"] for row in words.where("term <> ''").distinct().select("term").distinct().collect())

    rows = files.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # An empty term in every file's list counts the files.
    present = F.array_union(F.array_intersect(_terms(F.col("text")), _literals(vocabulary)), F.array(F.lit("")))
    counts = {row["term"]: row["count"] for row in rows.select(F.explode(present).alias("term")).groupBy("term").count().collect()}
    total = counts.get("", 0)
    weight = lambda count: log((1 + total) / (1 + count)) + 1
    idf = spark.createDataFrame([(t, weight(counts.get(t, 0))) for t in vocabulary], "term string, idf double")
    models = _unit_vectors(words, "template", idf, weight(0)).withColumnRenamed("weight", "share")
    notices = [i for i, row in enumerate(given) if "\n" not in row["text"].strip()]
    telling = _literals(_telling_terms(models.where(F.col("template").isin(notices)).withColumnRenamed("share", "weight"), least_similarity))

    is_licence_file = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    most_terms = 2 * max([len(given[i]["text"].split()) for i in notices], default=0)  # foreign terms would outweigh the notice in a longer block
    likely = _likely_parts(rows, is_licence_file, telling, most_terms)
    vectors = _unit_vectors(likely.groupBy("part").agg(F.first("terms").alias("terms")).select("part", F.explode("terms").alias("term")), "part", idf, weight(0))
    close = (vectors.join(F.broadcast(models), "term").groupBy("part", "template").agg(F.round(F.sum(F.col("weight") * F.col("share")), 9).alias("similarity"))
             .where(F.col("similarity") >= least_similarity).join(F.broadcast(numbered.select("template", "licence")), "template"))
    best = close.groupBy("part").agg(F.min(F.struct((F.col("licence") == RESERVED).alias("reserved"), (-F.col("similarity")).alias("distance"), "licence")).alias("best"))
    own = join_hot(likely.select("path", "part"), best, ["part"]).groupBy("path").agg(F.min("best").alias("best")).select(
        "path", F.col("best.licence").alias("licence"), (-F.col("best.distance")).alias("similarity"))
    return _with_folders(rows.select("path").distinct(), own, is_licence_file).withColumnRenamed("path", path_col)


def _with_folders(paths: DataFrame, own: DataFrame, is_licence_file: Column) -> DataFrame:
    """Give files without a notice the licence of the nearest folder above that has one."""
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    granted = own.where(is_licence_file).groupBy(folder.alias("above")).agg(F.min(F.struct("path", "licence")).alias("grant"))
    files = paths.join(own, "path", "left").withColumn("folder", folder)
    # Folders are far fewer than files: find each folder's licence once, then hand it to the files.
    folders = files.where("licence is null and path is not null").select("folder").distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")).withColumn("above", F.array_join(F.slice(steps, 1, F.col("depth")), "/"))
    nearest = above.join(granted, "above").groupBy("folder").agg(F.max_by("grant", "depth").alias("grant"))
    return join_hot(files, nearest, ["folder"], "left").select(
        "path", F.coalesce("licence", "grant.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("grant").isNotNull(), "folder").alias("found"), "similarity",
        F.when(F.col("licence").isNull(), F.col("grant.path")).alias("licence_path"))
