"""Find licences by comparing notices with templates, and pass them on.

A notice is a line or sentence that speaks of a licence. Its TF-IDF vector is
compared with those of the templates by cosine; version numbers must agree.
An SPDX line is taken at its word. A file without a notice of its
own takes the licence of the nearest directory above it that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.columns import row_key
from repolens.session import store

CUE = r"(?i)licen[cs]|copyright|copyleft|public domain|spdx|all rights reserved|permission is|endorse or promote"

# Notices are looked for in lines and in sentences that run over line ends.
# Comment signs may stand on the empty lines between paragraphs.
LINES = r"\n|(?<=[.!?;])\s+"
SENTENCES = r"\n[\s#*/%-]*\n|(?<=[.!?;:])\s+"

# Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|copyright|notice)[^/]*$"

# Customary notices and title lines of common licences, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                         "either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                         "either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "zlib License"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LGPL-2.1-only", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    *[(f"{name}-or-later", f"under the terms of the GNU {kind} General Public License as published by the Free Software Foundation, "
                           f"either version {version} of the License, or (at your option) any later version.")
      for name, kind, version in [("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"), ("AGPL-3.0", "Affero", "3")]],
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
]
# Text that longer licences share; it counts in files without other matches.
SHARED = [("BSD-2-Clause", "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                           "the following disclaimer.")]
STATED = r"(?i)SPDX-License-Identifier:\s*(\(*[\w.+:-]+\)*(?:\s+(?:OR|AND|WITH)\s+\(*[\w.+:-]+\)*)*)"
VERSION = r"(?i)(?<=(?:version|licen[cs]e|by|-sa|-nc|-nd|cc0|v\.?)[\s,-]{0,3})\d{1,2}(?:\.\d+)?(?!\d)|\d(?=[\s-]clause)"
TERMS = r"regexp_extract_all(lower({}), '[a-z]+|[0-9]+', 0)"


def _vectors(texts: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """Unit TF-IDF vectors as rows ``(key, term, weight)``."""
    terms = texts.selectExpr(key, f"explode({TERMS.format('notice')}) AS term").groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    raw = terms.join(weights, "term").withColumn("weight", F.expr("tf * idf"))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.expr("weight * weight"))).alias("norm"))
    return raw.join(norms, key).selectExpr(key, "term", "weight / norm AS weight")


def _version(notice: str) -> Column:
    """Version number in a notice, or an empty text; 2.0 is the same as 2."""
    return F.regexp_replace(F.regexp_extract(notice, VERSION, 0), r"\.0$", "")


def match_notices(notices: DataFrame, least: float = 0.7, templates: DataFrame | None = None) -> DataFrame:
    """``(notice_id, license, cosine, shared)`` of the best template for each
    distinct notice ``(notice_id, notice, copies)``; ties go to the first
    identifier. ``templates (license, notice, shared)`` replace the customary
    ones.

    A term's rarity is taken over the templates and all notices in the
    corpus, a notice counting once however often it is repeated."""
    spark = notices.sparkSession
    if templates is None:
        templates = spark.createDataFrame([(*t, False) for t in NOTICES] + [(*t, True) for t in SHARED],
                                          "license string, notice string, shared boolean")
    templates = store(templates.select("license", "notice", "shared", _version("notice").alias("version"))
                      .withColumn("template", F.monotonically_increasing_id()), "license_notice_templates")
    stated = F.regexp_extract("notice", STATED, 1)
    names = templates.groupBy(F.lower("license").alias("name")).agg(F.min("license").alias("license"))
    exact = (notices.select("notice_id", stated.alias("stated")).filter("stated <> ''")
             .join(names, F.lower("stated") == F.col("name"), "left")
             .selectExpr("notice_id", "coalesce(license, stated) AS license", "1.0D AS cosine", "false AS shared"))
    notices = notices.filter(stated == "")
    corpus = notices.select("notice").unionByName(templates.select("notice"))
    seen = corpus.selectExpr(f"explode(array_distinct({TERMS.format('notice')})) AS term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = store(seen.join(F.broadcast(corpus.agg(F.count(F.lit(1)).alias("n")))).selectExpr("term", "1 + ln((1 + n) / (1 + df)) AS idf"), "license_terms")
    known = store(_vectors(templates, weights, "template"), "license_templates").withColumnRenamed("weight", "known")
    return (_vectors(notices, weights, "notice_id").join(known, "term")
            .groupBy("notice_id", "template").agg(F.sum(F.expr("weight * known")).alias("cosine"))
            .filter(F.col("cosine") >= least).join(templates.drop("notice"), "template")
            .join(notices.select("notice_id", _version("notice").alias("version")), ["notice_id", "version"])
            .groupBy("notice_id").agg(F.expr("min(struct(-round(cosine, 9) AS far, license, shared))").alias("best"))
            .selectExpr("notice_id", "best.license", "-best.far AS cosine", "best.shared").unionByName(exact))


def scan_licenses(files: DataFrame, keys: list[str], path: str = "path", text: str = "text",
                  least: float = 0.7, templates: DataFrame | None = None) -> DataFrame:
    """One row per file: ``keys``, ``license`` (SPDX identifier or NULL), its
    ``cosine``, ``license_from`` (``file``, ``directory`` or NULL) and the
    ``directory`` it was taken from.

    Only a file named like a licence file speaks for its directory and those
    below it; notices in other files hold for that file. Among several notices
    or licence files the highest cosine counts, then the first identifier.
    ``templates`` are as in :func:`match_notices`.

    Whole texts are read, however long. NULL and empty texts have no notice; a
    file with a NULL path inherits nothing; repeated rows stay repeated, and
    an empty table gives no rows.
    """
    body = F.col(text)
    notices = F.when(body.rlike(CUE), F.filter(
        F.array_union(F.split(body, LINES), F.split(body, SENTENCES)), lambda s: s.rlike(CUE)))
    rows = store(files.select(F.monotonically_increasing_id().alias("row"), F.struct(*keys).alias("keys"),
                              F.expr(f"regexp_replace({path}, '/?[^/]*$', '')").alias("folder"),
                              F.coalesce(notices, F.array()).alias("notices"), F.col(path).rlike(LICENSE_FILE).alias("speaks")), "license_notices")
    spoken = rows.select("row", F.explode("notices").alias("notice")).withColumn("notice_id", row_key(F.col("notice")))
    found = store(match_notices(store(spoken.select("notice_id", "notice").distinct(), "distinct_notices"), least, templates), "license_matches")
    best = F.expr("min(struct(shared, -cosine AS far, license))").alias("best")
    own = store(spoken.select("row", "notice_id").join(found, "notice_id").groupBy("row").agg(best)
                .selectExpr("row", "struct(best.far, best.license) AS best"), "license_own")
    folders = store(rows.filter("speaks AND folder IS NOT NULL").select("row", "folder").join(own, "row")
                    .groupBy("folder").agg(F.min("best").alias("best")), "license_folders")

    # Each distinct directory looks for itself and everything above it, up
    # to the root, whose name is empty.
    above = (rows.select("folder").distinct().filter("folder IS NOT NULL")
             .selectExpr("folder", "split(folder, '/') AS steps")
             .selectExpr("folder", "explode(transform(sequence(0, size(steps)), i -> struct(i AS depth, array_join(slice(steps, 1, i), '/') AS above))) AS a"))
    nearest = store(above.join(folders.withColumnRenamed("folder", "from"), F.col("a.above") == F.col("from"))
                    .groupBy("folder").agg(F.expr("max_by(struct(from, best), a.depth)").alias("given")), "license_nearest")
    return (rows.select("row", "keys", "folder").join(own, "row", "left").join(nearest, "folder", "left")
            .selectExpr("keys.*", "coalesce(best.license, given.best.license) AS license",
                        "-coalesce(best.far, given.best.far) AS cosine",
                        "CASE WHEN best IS NOT NULL THEN 'file' WHEN given IS NOT NULL THEN 'directory' END AS license_from",
                        "CASE WHEN best IS NULL THEN given.from END AS directory"))
