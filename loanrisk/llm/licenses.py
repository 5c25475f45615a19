"""Licences named in texts, recognised by their sentences.

Each sentence is normalised and looked up among known licence sentences. The identifiers
of those found, in the order of the text, are matched against ordered rules: a licence is
reported where its whole sequence of sentences stands, and sentences taken by one rule are
not used by a later one. Licence sentences that complete no rule are reported as such.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.sources.tables import read_table

#: Known sentences by identifier, as licence texts and notices write them. `*` stands for any words, such as a name.
SENTENCES = {
    "apache-notice": ["Licensed under the Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "as-is-unless": [
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'
    ],
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'
    ],
    "mit-keep": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    ],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-endorse": [
        "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "The name of * may not be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "bsd-notice": ["Licensed under the BSD 3-Clause License"],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3"],
    "gpl2-notice": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2"],
    "gpl3-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "gpl2-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"
    ],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-notice": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-notice": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc0-notice": ["Licensed under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "public-domain": ["This is free and unencumbered software released into the public domain", "This work is in the public domain"],
    "all-reserved": ["All rights reserved"],
    "apache-title": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache License\nVersion 2.0, January 2004"],
    "gpl2-title": ["GNU General Public License\nVersion 2, June 1991"],
    "gpl3-title": ["GNU General Public License\nVersion 3, 29 June 2007"],
    "lgpl2-title": ["GNU Lesser General Public License\nVersion 2.1, February 1999"],
    "lgpl3-title": ["GNU Lesser General Public License\nVersion 3, 29 June 2007"],
    "agpl3-title": ["GNU Affero General Public License\nVersion 3, 19 November 2007"],
    "mpl2-title": ["Mozilla Public License Version 2.0", "Mozilla Public License\nVersion 2.0"],
}
#: Sequences of sentences that state a licence. The first rule that fits takes its sentences.
RULES = [
    ("Apache-2.0", ["apache-notice", "apache-comply", "apache-copy", "as-is-unless"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-notice"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("public domain", ["public-domain"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl2-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("MPL-2.0", ["mpl2-title"]),
]
#: Source files name their licence in one line by its short identifier.
SHORT_NAMES = sorted({name for name, _ in RULES if " " not in name} | {"LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later"})
SENTENCES |= {f"spdx-{name}": [f"SPDX-License-Identifier: {name}"] for name in SHORT_NAMES}
RULES += [(name, [f"spdx-{name}"]) for name in SHORT_NAMES]
#: Ends of sentences: a stop before white space, or a blank line. A single line break may stand
#: inside a sentence; where the whole is unknown, its lines are looked up one by one.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n"


def normal_form(sentence: str) -> str:
    """What `normalised` makes of a sentence; a `*` stays."""
    return re.sub("[^a-z0-9*]+", " ", sentence.lower()).strip()


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def recognise_licenses(df: DataFrame, sentences=SENTENCES, rules=RULES) -> DataFrame:
    """Add `license_sentences` and `licenses` to every row.

    `license_sentences` has the identifiers of the known sentences of `text` in order,
    `licenses` the licence of each rule that fits, in the order of `rules` and once for
    each place. Case, punctuation and line breaks inside a sentence make no difference. NULL
    and empty texts have neither; columns of these names are replaced. Rows are independent
    of each other, so nothing is shuffled.
    """
    # A known sentence may have a stop inside, as "v. 2.0" has, and then comes in several parts.
    known = {tuple(map(normal_form, re.split(SENTENCE_END, s))): name for name, forms in sentences.items() for s in forms}
    names = F.create_map(*[F.lit(x) for cut, name in known.items() for x in (" ".join(cut), name)])
    known_parts, most = sorted({part for cut in known for part in cut}), max(map(len, known))
    open_parts = [(part, *part.split("*")) for part in known_parts if "*" in part]

    def known_part(s: Column) -> Column:
        found = F.when(s.isin(*known_parts), s)
        for part, start, end in open_parts:
            found = found.when(s.startswith(start) & s.endswith(end), part)
        return found.otherwise("")

    parts = F.split(F.coalesce(F.col("text"), F.lit("")), SENTENCE_END)
    parts = F.transform(
        parts, lambda s: F.when(~s.contains("\n") | (known_part(normalised(s)) != ""), F.array(s)).otherwise(F.split(s, "\n"))
    )
    parts = F.transform(F.transform(F.flatten(parts), normalised), known_part)

    def named(parts: Column) -> Column:
        """The sentence that begins with each part, the longest if there are several."""
        wholes = lambda i: [F.array_join(F.slice(parts, i + 1, n), " ") for n in range(most, 0, -1)]
        return F.transform(parts, lambda s, i: F.when(s != "", F.coalesce(*[F.try_element_at(names, w) for w in wholes(i)])))

    found = F.flatten(F.transform(F.array(parts), named))
    marked = df.withColumn("license_sentences", F.filter(found, lambda name: name.isNotNull()))

    patterns = F.array(
        *[F.struct(F.lit(license).alias("license"), F.lit(" " + " ".join(ids) + " ").alias("ids")) for license, ids in rules]
    )
    # Identifiers are joined by two blanks, so that neighbouring matches don't share one.
    start = F.struct(
        F.concat(F.lit(" "), F.array_join("license_sentences", "  "), F.lit(" ")).alias("left"),
        F.array().cast("array<string>").alias("found"),
    )

    def apply(state: Column, rule: Column) -> Column:
        ids = F.replace(rule["ids"], F.lit(" "), F.lit("  "))
        ids = F.substring(ids, F.lit(2), F.length(ids) - 2)
        left = F.replace(state["left"], ids, F.lit(""))
        times = ((F.length(state["left"]) - F.length(left)) / F.length(ids)).cast("int")
        return F.struct(left.alias("left"), F.concat(state["found"], F.array_repeat(rule["license"], times)).alias("found"))

    matched = F.aggregate(patterns, start, apply, lambda s: s["found"])
    nothing = F.array().cast("array<string>")
    return marked.withColumn("licenses", F.when(F.size("license_sentences") > 0, matched).otherwise(nothing))


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and its licence sentences."""
    found = recognise_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses", "license_sentences")
