import math
import re

from hourglass.llm.licenses import NOTICE, TEMPLATES, scan_licenses, weigh_terms


def test_made_up_tree(spark):
    apache, mit = TEMPLATES[0][1], "Released under the MIT License."
    rows = [("a/LICENSE", apache), ("a/x/y/code.txt", "nothing here"), ("a/x/LICENSE.md", "long text\n" + mit), ("a/z/code.txt", None),
            ("a/x/own.txt", "words\n" + apache.upper() + "\nwords"), ("b/c.txt", "License to thrill, version 2.0"), (None, "plain"), (None, mit),
            ("a/z/code.txt", None), ("top.txt", "")]
    frame = spark.createDataFrame([(*r, "old") for r in rows], "path string, text string, license string")
    got = {(r.path, r.license, r.licensed_by) for r in scan_licenses(frame).collect()}
    assert scan_licenses(frame).count() == len(rows) and scan_licenses(frame.limit(0)).count() == 0
    assert got == {("a/LICENSE", "Apache-2.0", "a/LICENSE"), ("a/x/y/code.txt", "MIT", "a/x"), ("a/x/LICENSE.md", "MIT", "a/x/LICENSE.md"),
                   ("a/z/code.txt", "Apache-2.0", "a"), ("a/x/own.txt", "Apache-2.0", "a/x/own.txt"), ("b/c.txt", None, None), (None, None, None),
                   (None, "MIT", None), ("top.txt", None, None)}


def test_similarity_is_the_cosine(spark, sf0001):
    weights = weigh_terms(TEMPLATES)
    rows = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows += [text for _, text in TEMPLATES] + ["Licensed under the Apache License", "This file is under a BSD-style license"]

    def best(line):
        terms = set(filter(None, re.split("[^a-z0-9]+", line.lower())))
        norm = lambda x: math.sqrt(sum(weights.squares.get(t, weights.unseen) for t in x))
        return max((norm(terms & set(own)) ** 2 / (norm(terms) * norm(own) or 1), name) for name, own in zip(weights.names, weights.terms))

    frame = spark.createDataFrame([(f"d/{k}", x) for k, x in enumerate(rows)], "path string, text string")
    for row in scan_licenses(frame).collect():
        score, name = max((best(x) for x in rows[int(row.path[2:])].split("\n") if re.search(NOTICE, x)), default=(0, None))
        assert (row.license, row.similarity and round(row.similarity, 9)) == ((name, round(score, 9)) if score >= 0.6 else (None, None))


def test_near_neighbours_are_told_apart(spark):
    free = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public License\nas published by " \
           "the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    bsd = "Copyright (c) 2020, Someone\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided " \
          "that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of " \
          "conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of " \
          "conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n"
    third = "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived " \
            "from\n   this software without specific prior written permission.\n"
    notices = [
        ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("CC-BY-NC-4.0", "Released under CC BY-NC 4.0"),
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("GPL-2.0", free.format("program", "General", "2")), ("GPL-3.0", free.format("program", "General", "3")),
        ("LGPL-2.1", free.format("library", "Lesser General", "2.1")), ("AGPL-3.0", free.format("program", "Affero General", "3")),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("BSD-3-Clause", "Released under the BSD License."), ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + third),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that "
                "the above\ncopyright notice and this permission notice appear in all copies."),
        ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document\nunder the terms of the GNU Free Documentation License, "
                     "Version 1.2\nor any later version published by the Free Software Foundation;\nwith no Invariant Sections, no Front-Cover "
                     "Texts, and no Back-Cover Texts."),
        ("MIT", "Released under the MIT License."), ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0")]
    frame = spark.createDataFrame([(f"{k}/LICENSE", text) for k, (_, text) in enumerate(notices)], "path string, text string")
    got = {r.path: r.license for r in scan_licenses(frame).collect()}
    assert [got[f"{k}/LICENSE"] for k in range(len(notices))] == [name for name, _ in notices]
