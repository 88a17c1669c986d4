"""Licences in texts, recognised by their sentences and the order in which these stand."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.sources.tables import read_table

#: sentences of well-known licences and notices, by identifier
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "mit-named": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-named": "Licensed under the Apache License, Version 2.0",
    "gpl-free": "This program is free software",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-only": "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "lgpl2-terms": "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl21-terms": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-terms": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl2-terms": "made available under the terms of the Eclipse Public License 2.0",
    "epl2-long": "made available under the terms of the Eclipse Public License v2.0",
    "epl1-terms": "made available under the terms of the Eclipse Public License v1.0",
    "boost-named": "Distributed under the Boost Software License, Version 1.0",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "ccbysa4-named": "Licensed under CC BY-SA 4.0",
    "ccby4-long": "licensed under a Creative Commons Attribution 4.0 International License",
    "ccbysa4-long": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "ccbync4-long": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "ccbync4-named": "Licensed under CC BY-NC 4.0",
    "ccby4-named": "Licensed under CC BY 4.0",
    "spdx-tag": "SPDX-License-Identifier",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl2-title": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "boost-title": "Boost Software License - Version 1.0",
    "ccby4-title": "Creative Commons Attribution 4.0 International Public License",
    "ccbysa4-title": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "ccbync4-title": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
}

#: (licence, its sentences in order); the first rule that matches a sentence sequence wins over its shorter ones
RULES = (
    # a whole licence ends with the notice that it asks for
    ("Apache-2.0", ("apache-title", "apache-header", "apache-comply")),
    ("GPL-2.0", ("gpl2-title", "gpl-free", "gpl2-terms")),
    ("GPL-3.0", ("gpl3-title", "gpl-free", "gpl3-terms")),
    ("AGPL-3.0", ("agpl3-title", "gpl-free", "agpl3-terms")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("Apache-2.0", ("apache-named",)),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-terms")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-terms")),
    ("GPL-3.0", ("gpl3-named",)),
    ("CC-BY-NC-4.0", ("ccbync4-named",)),
    ("CC-BY-4.0", ("ccby4-named",)),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("LGPL-2.0-or-later", ("lgpl2-terms",)),
    ("LGPL-2.1-or-later", ("lgpl21-terms",)),
    ("LGPL-3.0-or-later", ("lgpl3-terms",)),
    ("AGPL-3.0-or-later", ("agpl3-terms",)),
    ("MPL-2.0", ("mpl2-terms",)),
    ("EPL-2.0", ("epl2-terms",)),
    ("EPL-2.0", ("epl2-long",)),
    ("EPL-1.0", ("epl1-terms",)),
    ("BSL-1.0", ("boost-named",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("CC-BY-SA-4.0", ("ccbysa4-named",)),
    ("CC-BY-4.0", ("ccby4-long",)),
    ("CC-BY-SA-4.0", ("ccbysa4-long",)),
    ("CC-BY-NC-4.0", ("ccbync4-long",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("LGPL-2.0", ("lgpl2-title",)),
    ("LGPL-2.1", ("lgpl21-title",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("AGPL-3.0", ("agpl3-title",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("EPL-1.0", ("epl1-title",)),
    ("EPL-2.0", ("epl2-title",)),
    ("BSL-1.0", ("boost-title",)),
    ("CC-BY-4.0", ("ccby4-title",)),
    ("CC-BY-SA-4.0", ("ccbysa4-title",)),
    ("CC-BY-NC-4.0", ("ccbync4-title",)),
)

#: every sentence above has one of these; texts without them are not taken apart
HINTS = ("licens", "permission", "redistribut", "copyright", "warrant", "software")

#: a licence expression after its tag, such as "(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0"
_TAGGED = (r"(?i)SPDX-License-Identifier:[ \t(]*([a-z0-9][a-z0-9.+-]*(?:[ \t)]+(?:and|or|with)[ \t(]+[a-z0-9][a-z0-9.+-]*)*)")
_BETWEEN_TAGGED = r"(?i)[ \t)]+with[ \t(]+[^ \t)]+|[ \t)]+(?:and|or)[ \t(]+"

#: words that mark a comment line; marks of other characters go with the punctuation
_COMMENT_WORDS = r"(?im)^[^\S\n]*(?:dnl|rem)(?=\s)"


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space.

    This also joins wrapped lines and drops the marks of a comment block.
    """
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _COMMENT_WORDS, " ")), r"[^\p{L}\p{N}]+", " "))


def tagged_licenses(text: Column) -> Column:
    """Identifiers that the licence tags of a text name, without exceptions to them; NONE and NOASSERTION name none."""
    named = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TAGGED), F.lit(1)),
                                  lambda x: F.split(F.regexp_replace(x, _BETWEEN_TAGGED, " "), " ")))
    return F.filter(named, lambda x: ~F.upper(x).isin("", "NONE", "NOASSERTION"))


def scan_licenses(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """(doc_id, licenses, sentence_ids) for every row of ``docs`` (doc_id, text) with a known sentence.

    The known sentences are searched in the normalised text, wherever its lines
    break and whatever punctuation divides it, and the identifiers found, in their
    order, are searched for each rule's sequence; other text may stand between. A rule's match is taken out of the
    sequence, so a licence isn't reported again by a shorter rule. ``licenses``
    is sorted and without repeats, and empty if the sentences are there but no
    rule is complete. A licence tag is a sentence too, "spdx-tag", and adds the
    identifiers after it as they are written there. Null and empty texts have
    no sentences.
    """
    sentences = sentences or SENTENCES
    names_of = {re.sub(r"[\W_]+", " ", s.lower()).strip(): name for name, s in sentences.items()}
    known = F.create_map(*[F.lit(x) for pair in names_of.items() for x in pair])
    # of two that start alike, the longer one
    pattern = f"(?<![^ ])({'|'.join(sorted(names_of, key=len, reverse=True))})(?![^ ])"
    hinted = docs
    if all(any(h in s for h in HINTS) for s in names_of):
        lowered = F.lower("text")
        hinted = docs.where(F.coalesce(*[F.when(lowered.contains(h), True) for h in HINTS], F.lit(False)))
    names = F.transform(F.regexp_extract_all(normalised(F.col("text")), F.lit(pattern), F.lit(1)), lambda s: known[s])
    found = hinted.select(F.col("doc_id").cast("long"), names.alias("sentence_ids"), F.col("text").alias("_text")).where("size(sentence_ids) > 0")
    rest: Column = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    matches = []
    for k, (_, sequence) in enumerate(rules):
        whole = " " + "  ".join(sequence) + " "
        found = found.withColumn(f"_rest{k}", rest)
        matches.append(F.col(f"_rest{k}").contains(whole))
        rest = F.replace(F.col(f"_rest{k}"), F.lit(whole), F.lit(" | "))
    ruled = F.array_compact(F.array(*[F.when(m, F.lit(name)) for m, (name, _) in zip(matches, rules, strict=True)]))
    tagged = F.when(F.array_contains("sentence_ids", "spdx-tag"), tagged_licenses(F.col("_text"))).otherwise(F.array().cast("array<string>"))
    licenses = F.array_sort(F.array_union(ruled, tagged))
    return found.select("doc_id", licenses.alias("licenses"), "sentence_ids")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in any document."""
    return scan_licenses(read_table(spark, root, "documents"))
