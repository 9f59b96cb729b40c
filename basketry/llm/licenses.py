"""Licence notices in texts, found by their likeness to licence templates.

Sentences and lines are compared with every template by the Dice coefficient over
word pairs. Two sets of pairs can only be alike enough if their sizes are close,
so most sentences are compared with few templates or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import let

# The sentences by which works name their licence, and whole sentences of each licence's text that others do not share.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
                   "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
                   "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such "
                   "Derivative Works in Source or Object form."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "This software is released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:",
                     "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                     "following disclaimer.",
                     "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                     "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0",
                "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
}
# Families of licences whose notices differ in a name and a version only.
GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_VERSIONS = {"GPL-2.0": "2, June 1991", "GPL-3.0": "3, 29 June 2007", "LGPL-2.1": "2.1, February 1999", "LGPL-3.0": "3, 29 June 2007",
                "AGPL-3.0": "3, 19 November 2007"}
COMMONS = {"CC-BY": "Attribution", "CC-BY-SA": "Attribution-ShareAlike", "CC-BY-NC": "Attribution-NonCommercial", "CC-BY-ND": "Attribution-NoDerivatives",
           "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported"}
for _license, _dated in GNU_VERSIONS.items():
    _name, _version = f"GNU {GNU[_license.split('-')[0]]} Public License", _dated.split(",")[0]
    TEMPLATES[_license] = [
        f"Licensed under the {_name}, version {_version}.", f"{_name} Version {_dated}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as published by the Free "
        f"Software Foundation, either version {_version} of the License, or (at your option) any later version."]
for _short, _long in COMMONS.items():
    for _version, _kind in COMMONS_VERSIONS.items():
        TEMPLATES[f"{_short}-{_version}"] = [
            f"Licensed under {_short.replace('-', ' ', 1)} {_version}.", f"This work is licensed under a Creative Commons {_long} {_version} {_kind} License.",
            f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative "
            f"Commons {_long} {_version} {_kind} Public License (\"Public License\")."]
# Words that make it another licence, however alike the rest is. So does another version number, where a template has one.
TELLING = ("lesser", "library", "affero", "sharealike", "noncommercial", "noderivatives", "noderivs", "sa", "nc", "nd")
# Licences whose text is that of another one and more.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    return let(words, lambda w: F.array_distinct(F.transform(
        F.when(F.size(w) > 1, F.slice(w, F.lit(2), F.size(w) - 1)).otherwise(F.expr("CAST(array() AS array<string>)")),
        lambda second, i: F.concat_ws(" ", F.get(w, i), second))))


def telling_words(text: Column, digits: bool) -> Column:
    """The words and, if asked for, single digits of a text that tell licences apart, sorted."""
    words = F.split(F.lower(text), "[^\\p{L}\\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.isin(*TELLING) | (w.rlike("^[1-9]$") if digits else F.lit(False)))))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, *, min_likeness: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_notices``, the best ``license`` with its ``likeness``, and ``notices``.

    ``notices`` lists each passage that is like a template: ``likeness``,
    ``license`` and the ``passage``, the best first, then by name and passage. A
    passage counts for the template that it is most like, among those with the same telling words
    and version; of equal ones for the later name. Where a text also has what only the longer licence of ``EXTENDED`` says,
    the passages that both share count for that one. NULL and empty texts have none; every row gives a row.
    """
    spark = docs.sparkSession
    rows = [(name, sentence) for name, sentences in sorted(templates.items()) for sentence in sentences]
    sentence = F.col("sentence")
    known = [(r["name"], r["pairs"], r["words"], r["marks"]) for r in spark.createDataFrame(rows, "name string, sentence string")
             .select("name", word_pairs(sentence).alias("pairs"), telling_words(sentence, False).alias("words"),
                     telling_words(sentence, True).alias("marks")).collect()]
    ratio = min_likeness / (2 - min_likeness)  # the least ratio of sizes that can reach the likeness
    # A passage that reaches it also has at least this share of the template's pairs. So it has one of any set of pairs that is
    # larger than the rest; the longest pairs are taken, as they are the rarest.
    telling = {p for _, pairs, *_ in known for p in sorted(pairs, key=len, reverse=True)[:int(len(pairs) * (1 - ratio) + 1e-9) + 1]}
    rare = F.array(*map(F.lit, sorted(telling)))

    def best(pairs: Column, passage: Column) -> Column:
        def likeness(words: Column, marks: Column, name: str, template: list[str], own_words: list[str], own_marks: list[str]) -> Column:
            n, size = len(template), F.size(pairs)
            alike = 2.0 * F.size(F.array_intersect(pairs, F.array(*map(F.lit, template)))) / (size + n)
            same = (marks if own_marks != own_words else words) == F.array(*map(F.lit, own_marks)).cast("array<string>")
            return F.struct(F.when((size >= ratio * n) & (size * ratio <= n) & same, alike).alias("likeness"), F.lit(name).alias("license"))
        compared = let(telling_words(passage, False), lambda words: let(telling_words(passage, True), lambda marks: F.array_max(
            F.array(*(likeness(words, marks, *t) for t in known)))))
        return F.when(F.arrays_overlap(pairs, rare), compared)

    body = F.coalesce(F.col(text), F.lit(""))
    sentences = F.split(body, "(?<=[.!?])\\s+|\\n[^\\p{L}\\p{N}\\n]*\\n")  # also at empty lines of a comment
    passages = F.array_distinct(F.concat(sentences, F.split(body, "\\n")))
    judged = F.transform(passages, lambda p: let(word_pairs(p), lambda pairs: best(pairs, p)).withField("passage", p))

    def named(found: Column) -> Column:
        for short, longer in EXTENDED.items():
            found = let(found, lambda every: F.when(F.exists(every, lambda n: n["license"] == longer), F.transform(every, lambda n: n.withField(
                "license", F.when(n["license"] == short, longer).otherwise(n["license"])))).otherwise(every))
        return found

    notices = F.sort_array(named(F.filter(judged, lambda n: n["likeness"] >= min_likeness)), asc=False)
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), notices.alias("notices"))
            .select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.get("notices", F.lit(0))["license"].alias("license"),
                    F.get("notices", F.lit(0))["likeness"].alias("likeness"), "notices"))
