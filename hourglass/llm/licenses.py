"""Find the licence of every file in a tree: by its own notice, or from the nearest licensed directory.

Notices are compared with templates by the cosine of their TF-IDF vectors; a term counts once. Only
built-in functions are used: each passage is an array of terms and the templates are literals.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.session import new_work_dir

#: Least cosine of a notice to its template.
SIMILAR = 0.6

#: Names of files that hold the licence of their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-._].*)?$"

#: (SPDX identifier, name) of common licences, as they are named after "licensed under".
NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"), ("MIT", "the MIT License"), ("ISC", "the ISC License"),
    ("BSD-3-Clause", "the BSD License"), ("BSD-3-Clause", "the BSD 3-Clause License"), ("BSD-3-Clause", "the New BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-2-Clause", "the Simplified BSD License"),
    *((f"{short}-{version}", f"the GNU {name} Public License, version {version.removesuffix('.0')}")
      for short, name, version in [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
                                   ("LGPL", "Lesser General", "3.0"), ("LGPL", "Library General", "2.0"), ("AGPL", "Affero General", "3.0")]),
    *((f"{short}-{version}", f"the {written}") for short, version in
      [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
      for written in (f"{short} version {version.removesuffix('.0')}", f"{short}v{version.removesuffix('.0')}")),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-1.1", "the Mozilla Public License, version 1.1"),
    ("EPL-2.0", "the Eclipse Public License 2.0"), ("EPL-1.0", "the Eclipse Public License 1.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"), ("Unlicense", "the Unlicense"), ("Zlib", "the zlib License"),
    ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    *((f"CC-{short}-{version}", text) for version, scope in [("4.0", "International"), ("3.0", "Unported")]
      for short, name in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"),
                          ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]
      for text in (f"CC {short} {version}", f"a Creative Commons Attribution{name} {version} {scope} License")),
]

_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
_BSD_3 = _BSD_2 + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _free_software(what: str, license_: str, version: str) -> str:
    return (f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {license_} Public License as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


#: Notices, headers, titles and texts of common licences, as (SPDX identifier, text).
TEMPLATES = [
    *((name, f"Licensed under {text}.") for name, text in NAMES),
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NAMES})),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", _BSD_2), ("BSD-2-Clause", _BSD_2 + _DISCLAIMER), ("BSD-3-Clause", _BSD_3), ("BSD-3-Clause", _BSD_3 + _DISCLAIMER),
    ("MIT", _MIT + "."),
    ("MIT", _MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                   "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", _ISC + "."),
    *((f"GFDL-{version}", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
                          f"License, Version {version} or any later version published by the Free Software Foundation; with no Invariant Sections, "
                          "no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the section entitled \"GNU Free "
                          "Documentation License\".")
      for version in ("1.2", "1.3")),
    ("GPL-1.0", _free_software("program", "General", "1")), ("GPL-2.0", _free_software("program", "General", "2")),
    ("GPL-3.0", _free_software("program", "General", "3")),
    ("LGPL-2.0", _free_software("library", "Library General", "2")), ("LGPL-2.1", _free_software("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _free_software("library", "Lesser General", "3")), ("AGPL-3.0", _free_software("program", "Affero General", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: A passage is a notice if it speaks of a licence, a permission or the public domain.
NOTICE = r"(?i)licen[cs]|permission|permitted|public domain|\bCC0\b|\bCC[ -]BY\b"

_GAP = r"[^a-z0-9]+"


class TermWeights(NamedTuple):
    """Squared inverse document frequencies of the templates' terms."""

    names: list[str]
    terms: list[list[str]]
    squares: dict[str, float]
    unseen: float


def weigh_terms(templates: list[tuple[str, str]]) -> TermWeights:
    terms = [sorted(set(filter(None, re.split(_GAP, text.lower())))) for _, text in templates]
    squares = {x: (1 + math.log((1 + len(terms)) / (1 + sum(x in t for t in terms)))) ** 2 for t in terms for x in t}
    return TermWeights([name for name, _ in templates], terms, squares, (1 + math.log(1 + len(terms))) ** 2)


def _best_match(passage: Column, weights: TermWeights) -> Column:
    """The most similar template of a passage, as (similarity, license)."""
    squares = F.create_map(*(F.lit(v) for pair in weights.squares.items() for v in pair))

    def norm(of: Column) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda total, x: total + squares[x])

    templates = F.array(*(F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, own)).alias("terms"),
                                   F.lit(sum(weights.squares[x] for x in own)).alias("norm"))
                          for name, own in zip(weights.names, weights.terms)))

    def weighed(terms: Column) -> Column:
        known = F.array_intersect(terms, F.array(*map(F.lit, weights.squares)))
        return F.struct(known.alias("known"), (norm(known) + weights.unseen * (F.size(terms) - F.size(known))).alias("norm"))

    def similarity(own: Column, template: Column) -> Column:
        shared = norm(F.array_intersect(own["known"], template["terms"]))
        return F.struct(F.coalesce(F.try_divide(shared, F.sqrt(own["norm"] * template["norm"])), F.lit(0.0)).alias("similarity"),
                        template["license"].alias("license"))

    # One-element arrays hold what all templates are compared with, so it is computed once.
    terms = F.array(F.array_distinct(F.filter(F.split(F.lower(passage), _GAP), lambda x: x != "")))
    return F.transform(F.transform(terms, weighed), lambda own: F.array_max(F.transform(templates, lambda x: similarity(own, x))))[0]


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, similar: float = SIMILAR) -> DataFrame:
    """All columns of ``files`` (path, text) but the text, with ``license``, ``similarity`` and ``licensed_by``.

    A notice is a line, a paragraph or, in a licence file, the whole text, that speaks of a licence or a
    permission. licensed_by is the file's own
    path, or the directory that a file without a notice inherits from: the nearest one above it with a
    licence file; of several there, the most similar counts, then the last name. All three are null where there is none.
    A null path inherits nothing. Columns of the input with these names are replaced.
    """
    weights = weigh_terms(templates or TEMPLATES)
    files = files.drop("license", "similarity", "licensed_by", "_found", "_folder")
    text, parts = F.col("text"), F.split("path", "/")
    name = F.element_at(parts, -1)
    notices = F.array_distinct(F.filter(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"),
                                                 F.when(name.rlike(LICENSE_FILE), F.array(text)).otherwise(F.array())), lambda x: x.rlike(NOTICE)))
    best = F.when(text.rlike(NOTICE), F.array_max(F.transform(notices, lambda x: _best_match(x, weights))))
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    found = files.select(*(x for x in files.columns if x != "text"), best.alias("_found"), F.when(F.col("path").isNotNull(), folder).alias("_folder"))
    # Written once, without the texts: three steps read it.
    folder = new_work_dir(files.sparkSession, "licenses")
    found.write.parquet(folder)
    found = files.sparkSession.read.parquet(folder)
    found = found.withColumn("_found", F.when(F.col("_found.similarity") >= similar, F.col("_found")))

    licensed = (found.where(name.rlike(LICENSE_FILE) & F.col("_found").isNotNull())
                .groupBy(F.col("_folder").alias("above")).agg(F.max("_found").alias("_given")))
    steps = F.split("_folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    nearest = (found.select("_folder").where("_folder is not null").distinct().select(F.col("_folder").alias("_of"), above.alias("above"))
               .join(licensed, "above").groupBy("_of").agg(F.max_by(F.struct("above", "_given"), F.length("above")).alias("_inherited")))
    joined = found.join(nearest, found["_folder"] == nearest["_of"], "left")
    license_ = F.coalesce("_found", "_inherited._given")
    return joined.select(*(found[x] for x in found.columns if not x.startswith("_f")), license_["license"].alias("license"),
                         license_["similarity"].alias("similarity"),
                         F.when(F.col("_found").isNotNull(), F.col("path")).otherwise(F.col("_inherited.above")).alias("licensed_by"))
