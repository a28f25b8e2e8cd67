"""Find the licence of every file from notices in it, or from the nearest folder that has one.

Lines and paragraphs are compared with the wording of known notices by TF-IDF
cosine over sparse vectors, and licence files also as a whole with the full
texts of licences, which lie in ``license_texts``. A file without a notice of its own takes that of
the licence file in its nearest ancestor folder.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunning.llm.tables import numbered, small, stored

#: Creative Commons licences: code and name of the terms, and how the versions call themselves.
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
CC_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
GNU = (("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)))
#: The opening that all BSD licences share; `bsd_variant` tells them apart by their conditions.
BSD = "BSD"
#: Wording of common licence notices and standard file headers: licence and text.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    (BSD, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This program is free software; you can redistribute it under the terms of the GNU General Public License, version 2"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"{code}-{float(v)}", text) for code, name, versions in GNU for v in versions for text in (
        f"This work is licensed under the GNU {name} Public License, version {v}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
        f"as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.")),
    *((f"CC-{code}-{v}", text) for code, name in CREATIVE_COMMONS for v, kind in CC_VERSIONS for text in (
        f"Licensed under CC {code} {v}", f"This work is licensed under a Creative Commons {name} {v} {kind} License", f"Creative Commons {name} {v} {kind} Public License")),
)
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
SIMILARITY = 0.75


def terms(text: Column) -> Column:
    """Words and numbers in lower case; version numbers stay whole."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})|(?<!\p{N})\."), "")


def template_weights(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> tuple[DataFrame, list[str], float]:
    """Unit TF-IDF vectors of the notices, the terms that a match must hold, and the weight of other words.

    Document frequencies are those of all ``files``. Other words weigh as much
    as the mean term of the notices. By the Cauchy-Schwarz inequality, a text
    that has only the most frequent terms of the notices can't reach
    `SIMILARITY` while those make up less than its square of every vector; all
    further terms are the ones of which a match must hold one.
    """
    spark = files.sparkSession
    template = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "template int, license string, notice string")
    counted = template.select("template", "license", F.explode(terms(F.col("notice"))).alias("term")).groupBy("template", "license", "term").agg(F.count("*").alias("tf"))
    vocabulary = [r["term"] for r in counted.select("term").distinct().orderBy("term").collect()]
    known = F.array(*[F.lit(t) for t in vocabulary])
    found = files.select(F.explode(F.array_intersect(terms(F.coalesce("text", F.lit(""))), known)).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    df = {r["term"]: r["df"] for r in found.collect()}  # terms of the notices only
    n = files.count()
    idf = spark.createDataFrame([(t, df.get(t, 0)) for t in vocabulary], "term string, df long").withColumn("idf", F.log((F.lit(n) + 1) / (F.col("df") + 1)) + 1)
    weighed = counted.join(F.broadcast(idf), "term").withColumn("w", F.col("tf") * F.col("idf"))
    vectors = weighed.withColumn("unit", F.col("w") / F.sqrt(F.sum(F.col("w") ** 2).over(Window.partitionBy("template")))).select("template", "license", "term", "idf", "unit").collect()
    mass: dict[int, float] = {}
    common: set[str] = set()
    for term in sorted(vocabulary, key=lambda t: -df.get(t, 0)):
        after = mass | {r["template"]: mass.get(r["template"], 0) + r["unit"] ** 2 for r in vectors if r["term"] == term}
        if max(after.values()) >= SIMILARITY ** 2:
            break
        mass, common = after, common | {term}
    return (spark.createDataFrame(vectors, "template int, license string, term string, idf double, unit double"), [t for t in vocabulary if t not in common],
            sum({r["term"]: r["idf"] for r in vectors}.values()) / len(vocabulary))


def license_texts() -> list[tuple[str, str]]:
    """Licence and full text of every file in ``license_texts``."""
    found = (resources("dunning.llm") / "license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found if f.name.endswith(".txt"))


def text_weights(spark: SparkSession) -> tuple[DataFrame, float]:
    """Unit TF-IDF vectors of the full licence texts, and the weight of other words.

    Document frequencies are those of the licences, so that a corpus in which
    one licence prevails doesn't make its words worthless. Counts enter by
    their logarithm: long texts repeat common words very often.
    """
    texts = license_texts()
    template = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "template int, license string, wording string")
    counted = template.select("template", "license", F.explode(terms(F.col("wording"))).alias("term")).groupBy("template", "license", "term").agg((1 + F.log(F.count("*"))).alias("tf"))
    weighed = counted.withColumn("idf", F.log((len(texts) + 1) / (F.count("*").over(Window.partitionBy("term")) + 1)) + 1).withColumn("w", F.col("tf") * F.col("idf"))
    vectors = weighed.withColumn("unit", F.col("w") / F.sqrt(F.sum(F.col("w") ** 2).over(Window.partitionBy("template")))).select("template", "license", "term", "idf", "unit").collect()
    idf = {r["term"]: r["idf"] for r in vectors}
    return spark.createDataFrame(vectors, "template int, license string, term string, idf double, unit double"), sum(idf.values()) / len(idf)


def bsd_variant(text: Column) -> Column:
    """The BSD licence whose conditions a text with their shared opening holds."""
    plain = F.lower(text)
    return F.when(~plain.contains("endorse"), "BSD-2-Clause").when(plain.contains("advertising materials"), "BSD-4-Clause").otherwise("BSD-3-Clause")


def similar_wording(words: DataFrame, vectors: DataFrame, other: float) -> DataFrame:
    """``file_no``, ``variant``, ``license`` and ``similarity`` where a unit's ``words`` (``term``, ``tf``) come near a template."""
    unit = ["file_no", "unit_no", "variant"]
    weighed = words.join(F.broadcast(vectors.select("term", "idf").distinct()), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(other)))
    norms = weighed.groupBy("file_no", "unit_no").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    dots = weighed.join(F.broadcast(vectors.select("term", "template", "license", "unit")), "term").groupBy(*unit, "template", "license").agg(F.sum(F.col("w") * F.col("unit")).alias("dot"))
    scored = dots.join(norms, ["file_no", "unit_no"]).withColumn("similarity", F.least(F.col("dot") / F.col("norm"), F.lit(1.0)))
    return scored.filter(F.col("similarity") >= SIMILARITY).select("file_no", "variant", "license", "similarity")


def own_notices(files: DataFrame) -> DataFrame:
    """``file_no``, ``license`` and ``similarity`` of the best notice in each file that has one.

    Files marked ``whole`` are also compared as a whole with full licence texts.
    """
    vectors, telling, other = template_weights(files)
    anchors = F.array(*[F.lit(t) for t in telling])
    full = F.coalesce(F.col("text"), F.lit(""))
    likely = files.filter(F.arrays_overlap(terms(full), anchors))
    # Lines of signs alone, as in comments, part paragraphs like empty ones.
    blocks = F.filter(F.split(full, r"\n[^\p{L}\p{N}\n]*(?=\n)"), lambda b: F.instr(F.ltrim(b, F.lit("\n")), "\n") > 0)
    units = likely.select("file_no", bsd_variant(full).alias("variant"), F.posexplode(F.concat(F.split(full, "\n"), blocks)).alias("unit_no", "unit")).withColumn("terms", terms(F.col("unit")))
    unit = ["file_no", "unit_no", "variant"]
    words = units.filter(F.arrays_overlap("terms", anchors)).select(*unit, F.explode("terms").alias("term")).groupBy(*unit, "term").agg(F.count("*").alias("tf"))
    texts = files.filter("whole").select("file_no", F.lit(-1).alias("unit_no"), F.lit("").alias("variant"), F.explode(terms(full)).alias("term"))
    found = similar_wording(words, vectors, other).unionByName(
        similar_wording(texts.groupBy(*unit, "term").agg((1 + F.log(F.count("*"))).alias("tf")), *text_weights(files.sparkSession)))
    named = found.withColumn("license", F.when(F.col("license") == BSD, F.col("variant")).otherwise(F.col("license")))
    return named.groupBy("file_no").agg(F.max(F.struct("similarity", "license")).alias("b")).select("file_no", "b.license", "b.similarity")


def file_licenses(files: DataFrame) -> DataFrame:
    """The licence of every row of ``files`` (``path``, ``text`` and any others but these).

    Adds ``license``, ``similarity`` (of the notice, up to 1) and
    ``license_path``: the file that states the licence. That is the file
    itself, or else the licence file in the nearest folder above it; of
    several there, the one with the best notice, then the first path. All
    three are null where nothing is found, and for a null ``path`` nothing is
    inherited. Repeated rows each get their result.
    """
    boxed = files.select(F.struct(*[c for c in files.columns if c not in ("license", "similarity", "license_path")]).alias("row"), "path", "text")
    rows = numbered(boxed).withColumnRenamed("row_no", "file_no")
    name, folder = F.regexp_extract("path", r"[^/]*$", 0), F.regexp_replace("path", r"/?[^/]*$", "")
    own = stored(own_notices(rows.select("file_no", "text", F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)).alias("whole"))), "own-notices")
    placed = rows.select("file_no", "path", folder.alias("folder"), name.alias("name"))
    stated = placed.filter(F.col("name").rlike(LICENSE_FILE)).join(own, "file_no")
    folders = stored(stated.groupBy("folder").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "path", "license")).alias("l")), "licensed-folders")
    # Every folder above a file, joined by its path; the longest path is the nearest.
    steps = F.split("folder", "/")
    waiting = placed.join(own.select("file_no"), "file_no", "left_anti").filter("path is not null").select("folder").distinct()
    above = waiting.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))).alias("up")).distinct()
    near = above.join(small(folders.withColumnRenamed("folder", "up")), "up").groupBy("folder").agg(F.max_by("l", F.length("up")).alias("l"))
    joined = rows.withColumn("folder", folder).join(own, "file_no", "left").join(near, "folder", "left")
    return joined.select("row.*", F.coalesce("license", "l.license").alias("license"),
                         F.coalesce("similarity", -F.col("l.s")).alias("similarity"), F.when(F.col("license").isNotNull(), joined["path"]).otherwise(F.col("l.path")).alias("license_path"))
