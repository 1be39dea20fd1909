"""Licences of files: statements matched to templates, then inherited down the folders.

Lines of a file that speak of licensing are compared with short templates of
common licences by the cosine of their TF-IDF weights.  The weights count every
statement of every file.  The cosines of a file's statements are added up for each
licence, so a clause that only one of two similar licences has decides between them; a
reservation of all rights counts only where no licence is named.  A file without a statement of its own takes the licence
of the nearest folder above it (its own folder first) that holds a licence file.

Equal statements are matched once, however many files carry them, and folders are
resolved once each, so neither a popular notice nor a huge folder gathers in one
task.  Everything is built from Spark's own functions.

Defined results: NULL and empty texts have no statements; rows with equal paths are
judged together and each returned; ties go to the licence first in alphabetical
order; rows with a NULL path are returned with their own licence only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD = "Redistribution and use in source and binary forms, with or without modification"
_ENDORSE = ("contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission")
#: licences whose full texts open with a title and a dated version, each on its own line
TITLES = [
    ("AGPL-3.0", "GNU Affero General Public License", "Version 3, 19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License", "Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License", "Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License", "Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License", "Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "Version 3, 29 June 2007"),
]
#: short statements by licence, as found in file headers and licence files; licences that
#: share a statement are told apart by the others
TEMPLATES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD),
    ("BSD-3-Clause", _ENDORSE),
    ("BSD-4-Clause", _BSD),
    ("BSD-4-Clause", _ENDORSE),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("proprietary", "Copyright. All rights reserved"),
    *((name, line) for name, *lines in TITLES for line in lines),
]
STATEMENT = (r"(?i)licen[cs]ed?\b|copyright|all rights reserved|public domain"
             r"|permission is hereby granted|permission to use|redistribution and use"
             r"|endorse or promote|advertising materials|\bCC0\b|^\s*version [0-9.]+, [a-z0-9 ]+$|\bSPDX")
#: one of these is in every text with a statement; plain searches pass over the other texts quickly
MARKS = ["licen", "copyright", "all rights", "public domain", "permission is",
         "permission to use", "redistribution", "endorse or", "advertising mat", "cc0", "spdx"]
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-_.].*)?$"
LEAST_COSINE = 0.5
#: a statement line is a sentence or two; longer lines count with each of their sentences
SENTENCE_END = r"(?<=[a-z)]{2}[.!?])\s+"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), lambda t: t != "")


def weighted(rows: DataFrame, key: list[str], idf: DataFrame, unseen: Column) -> DataFrame:
    """(key, term, weight) with unit length for each key."""
    counted = (rows.select(*key, F.explode(terms(F.col("statement"))).alias("term"))
               .groupBy(*key, "term").count().join(idf, "term", "left")
               .withColumn("weight", F.col("count") * F.coalesce("idf", unseen)))
    length = counted.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return counted.join(length, key).select(*key, "term", (F.col("weight") / F.col("length")).alias("weight"))


def match_statements(statements: DataFrame) -> DataFrame:
    """The best licences of every distinct ``statement`` (with ``n``, its occurrences).

    Licences that share the nearest template are all returned.
    """
    spark = statements.sparkSession
    templates = spark.range(1).select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("statement"),
                 F.lit(i).alias("template")) for i, (name, text) in enumerate(TEMPLATES)))).alias("t")
    ).select("t.*")
    total = statements.agg(F.sum("n").alias("total"))
    idf = (statements.select(F.explode(F.array_distinct(terms(F.col("statement")))).alias("term"), "n")
           .groupBy("term").agg(F.sum("n").alias("df"))
           .join(F.broadcast(total))
           .select("term", F.log1p(F.col("total") / F.col("df")).alias("idf")))
    ours = weighted(statements, ["statement"], idf, F.lit(1.0))
    theirs = weighted(templates, ["license", "template"], idf, F.lit(1.0))
    return (ours.alias("a").join(F.broadcast(theirs).alias("b"), "term")
            .groupBy("statement", "license", "template")
            .agg(F.sum(F.col("a.weight") * F.col("b.weight")).alias("cosine"))
            .where(F.col("cosine") >= LEAST_COSINE)
            .groupBy("statement")  # at most one entry for each template
            .agg(F.collect_set(F.struct(F.round("cosine", 9).alias("cosine"), "license")).alias("near"))
            .select("statement", F.explode(F.filter("near", lambda x: x["cosine"] == F.array_max(
                F.col("near.cosine")))).alias("best"))
            .select("statement", "best.license", "best.cosine"))


def folders_above(folder: Column) -> Column:
    """A folder and every folder above it, the root ('') last."""
    parts = F.split(folder, "/")
    return F.transform(F.sequence(F.size(parts), F.lit(0)),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licenses(files: DataFrame) -> DataFrame:
    """Licence of every file: path, own_license, cosine, inherited_from, license.

    ``files`` has the columns ``path`` (with slashes) and ``text``; others are ignored.
    """
    lines = F.filter(F.split("text", r"\r?\n"), lambda x: x.rlike(STATEMENT))
    sentences = F.flatten(F.transform(lines, lambda x: F.filter(
        F.split(x, SENTENCE_END), lambda y: y.rlike(STATEMENT))))
    marked = reduce(Column.__or__, (F.lower("text").contains(mark) for mark in MARKS))
    stated = files.where(marked).select("path", F.explode(F.array_distinct(F.transform(
        sentences, lambda x: F.trim(x)))).alias("statement"))
    matched = match_statements(stated.groupBy("statement").agg(F.count("*").alias("n")))
    reserved = F.col("license") == "proprietary"  # stands above open licences, too
    own = (stated.join(matched, "statement").groupBy("path", "license")
           .agg(F.round(F.sum("cosine"), 6).alias("total"), F.max("cosine").alias("cosine"))
           .groupBy("path").agg(F.min(F.struct(reserved.alias("reserved"), (-F.col("total")).alias("less"),
                                               "license", "cosine")).alias("best"))
           .select("path", F.col("best.license").alias("own_license"), "best.cosine"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE))
               .groupBy(folder.alias("above"))
               .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "own_license")).alias("best"))
               .select("above", F.col("best.own_license").alias("folder_license")))
    resolved = (files.select(folder.alias("folder")).distinct()
                .select("folder", F.posexplode(folders_above(F.col("folder"))).alias("up", "above"))
                .join(granted, "above")
                .groupBy("folder").agg(F.min(F.struct("up", "above", "folder_license")).alias("near"))
                .select("folder", "near.above", "near.folder_license"))
    inherits = F.col("own_license").isNull()
    return (files.select("path", folder.alias("folder")).join(own, "path", "left")
            .join(resolved, "folder", "left")
            .select("path", "own_license", "cosine",
                    F.when(inherits, F.col("above")).alias("inherited_from"),
                    F.coalesce("own_license", "folder_license").alias("license")))
