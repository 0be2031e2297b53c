"""Licences of files: stated in the file, or inherited from a directory above.

Each line of a text is compared with licence statements by the cosine of their
TF-IDF vectors. A file that is little more than such a statement, or is named
like a licence file, also speaks for its directory; files that state nothing
take the licence of the nearest directory above them that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

# Common statements of widely used licences, by SPDX identifier.
STATEMENTS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
FILE_NAME = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def scan_licences(files: DataFrame, path: Column, id_col: str = "doc_id", text_col: str = "text",
                  least: float = 0.6) -> DataFrame:
    """(id, path, licence, similarity, origin) for every row of ``files``.

    ``origin`` is ``own``, ``inherited`` or ``none``. The best statement of a file
    counts, ties going to the first identifier in alphabetical order; so do the
    licence files of one directory. Null texts state nothing. Rows without a path
    inherit nothing. Words that no statement has weigh as much as the rarest.
    """
    spark = files.sparkSession
    statements = [(name, Counter(_words(s))) for name, many in STATEMENTS.items() for s in many]
    known = sorted({w for _, s in statements for w in s})
    rows = files.select(F.col(f"`{id_col}`").alias("id"), path.alias("path"),
                        F.monotonically_increasing_id().alias("row"), F.col(f"`{text_col}`").alias("text"))
    words = F.split(F.lower("text"), "[^a-z0-9]+")
    held = F.array_intersect(words, F.array(*map(F.lit, known)))
    seen = files.select(F.col(f"`{text_col}`").alias("text")).select(F.explode(held).alias("word"))
    often = {r.word: r.n for r in seen.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = files.count()
    rarest = math.log(total + 1) + 1
    weight = {w: math.log((total + 1) / (often.get(w, 0) + 1)) + 1 for w in known}

    vectors, telling = [], set()
    for i, (name, counts) in enumerate(statements):
        norm = math.sqrt(sum((n * weight[w]) ** 2 for w, n in counts.items()))
        parts = sorted(((n * weight[w] / norm, w) for w, n in counts.items()), reverse=True)
        vectors += [(w, i, name, x) for x, w in parts]
        left = 1.0
        for x, w in parts:  # without all of these words the cosine stays below ``least``
            if left < least ** 2:
                break
            telling.add(w)
            left -= x * x
    pattern = rf"(?i)\b({'|'.join(sorted(telling))})\b"
    terms = F.broadcast(spark.createDataFrame(vectors, "word string, statement int, licence string, part double"))
    weights = F.broadcast(spark.createDataFrame(list(weight.items()), "word string, weight double"))

    lines = (rows.where(F.col("text").rlike(pattern))
             .select("row", F.length("text").alias("size"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .where(F.col("text").rlike(pattern)))
    counted = (lines.select("row", "size", "line", F.length("text").alias("long"), F.explode(words).alias("word"))
               .where("word <> ''").groupBy("row", "size", "line", "long", "word")
               .agg(F.count(F.lit(1)).alias("n")).join(weights, "word", "left")
               .withColumn("x", F.col("n") * F.coalesce("weight", F.lit(rarest))))
    counted = stored(counted, "licence-words")
    norms = counted.groupBy("row", "line").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    alike = (counted.join(terms, "word").groupBy("row", "size", "line", "long", "statement", "licence")
             .agg(F.sum(F.col("x") * F.col("part")).alias("dot")).join(norms, ["row", "line"])
             .withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 9))
             .where(F.col("similarity") >= least))
    stated = alike.groupBy("row").agg(
        F.min(F.struct(-F.col("similarity"), "licence")).alias("best"),
        (F.sum_distinct("long") * 2 >= F.first("size")).alias("mostly"))
    own = stored(rows.drop("text").join(stated, "row", "left"), "licences")

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    speaks = (own.where(F.col("best").isNotNull() & (F.col("mostly") | F.col("path").rlike(FILE_NAME)))
              .groupBy(directory.alias("above")).agg(F.min("best").alias("given")))
    parts = F.split("directory", "/")
    above = (own.select(directory.alias("directory")).distinct().where("directory is not null")
             .select("directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
             .withColumn("above", F.array_join(F.slice(F.split("directory", "/"), F.lit(1), F.col("depth")), "/")))
    given = stored(above.join(speaks, "above").groupBy("directory")
                   .agg(F.max_by("given", "depth").alias("given")), "directories")
    result = own.withColumn("directory", directory).join(given, "directory", "left")
    taken = F.coalesce("best", "given")
    return result.select(F.col("id").alias(id_col), "path", taken["licence"].alias("licence"),
                         (-taken["col1"]).alias("similarity"),
                         F.when(F.col("best").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited")
                         .otherwise("none").alias("origin"))
