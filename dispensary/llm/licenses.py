"""Licences that texts state, recognised sentence by sentence.

Normalised sentences that occur in licences and licence notices have
identifiers. A document becomes the sequence of its sentences' identifiers, and
each licence has ordered rules: sequences of identifiers that state it. A
sentence without an identifier between those of a rule breaks it, as it may
change the terms.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence texts by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission.",
    "bsd-warranty": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
                    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    "apache-use": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-free-2": "This program is free software;",
    "gpl-terms-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
                   "Software Foundation;",
    "gpl-version-2": "either version 2 of the License, or (at your option) any later version.",
    "gpl-lesser-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                       "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                       "any later version.",
    "gpl-lesser-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                        "the Free Software Foundation;",
    "gpl-version-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "gpl-affero-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                       "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                       "any later version.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
}
#: Identifier sequences that state a licence, in the order of the text.
RULES = {
    "MIT": [["mit-grant", "mit-notice"]],
    "ISC": [["isc-grant"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty"]],
    "Apache-2.0": [["apache-use", "apache-comply"]],
    "GPL-3.0": [["gpl-free"]],
    "GPL-2.0": [["gpl-free-2", "gpl-terms-2", "gpl-version-2"]],
    "LGPL-3.0": [["gpl-lesser-free"]],
    "LGPL-2.1": [["gpl-free-2", "gpl-lesser-terms", "gpl-version-2.1"]],
    "AGPL-3.0": [["gpl-affero-free"]],
    "MPL-2.0": [["mpl-subject"]],
    "Unlicense": [["public-domain"]],
}
#: Names by which one-sentence notices call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}
#: Creative Commons licences: their conditions and the words for them.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: How a notice opens, in normalised words; every opening becomes "under".
OPENING = (r"^(?:this \w+ is )?(?:licensed|released|distributed|available|published) under "
           r"(?:the terms of )?(?:the |a )?")
#: Licence sentences that name their holder or subject: how they begin, the words up to the name's end, and those of SENTENCES.
NAMING = [
    ("neither the name", "^neither the names? of .+? nor the names of .*?contributors", "neither the name of the copyright holder nor the names of its contributors"),
    ("this software is provided by", "^this software is provided by .+? as is and", "this software is provided by the copyright holders and contributors as is and"),
    ("this ", r"^this \w+ is free software", "this program is free software"),
]
UNKNOWN = "?"
#: A holder's name goes on here, as in "the name of Example Inc. nor the names" or "the name of A. Writer nor the names".
NAME_GOES_ON = r"(?:(?!(?i:neither))[^!?;]){0,120}\b(?i:nor)[^\p{L}]+(?i:the[^\p{L}]+names)"
#: Where a sentence ends: after its mark except in "v. 2.0" and holders' names, after a colon that ends a line, and at a
#: line without words, which may hold comment marks. Marks before the next word go with the end.
SENTENCE_END = (r"(?:(?<=[.!?;])(?<!\b[vV]\.)\s(?!" + NAME_GOES_ON + r")|(?<=:)[ \t\r]*\n|\n[^\p{L}\p{N}]*\n)[^\p{L}\p{N}]*")


def normalised(sentence: str) -> str:
    return re.sub(OPENING, "under ", re.sub("[^0-9a-z]+", " ", sentence.lower()).strip())


def known_sentences() -> dict[str, str]:
    """Normalised sentences with their identifiers; a one-sentence notice has its licence as identifier."""
    names = {k: list(v) for k, v in NAMES.items()}
    for (code, words), version in product(CREATIVE_COMMONS.items(), ("3.0", "4.0")):
        names[f"CC-{code}-{version}"] = [f"CC {code} {version}", f"CC {code} {version} license",
                                         f"Creative Commons {words} {version} License",
                                         f"Creative Commons {words} {version} International License"]
    known = {normalised(s): k for k, s in SENTENCES.items()}
    for licence, called in names.items():
        for suffix in ("", "-only", "-or-later") if "GPL" in licence else ("",):
            known[normalised(f"SPDX-License-Identifier: {licence}{suffix}")] = licence
        for name in called:
            known[normalised(f"Licensed under the {name}")] = licence
    return known


def given(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with the value computed once, however often it occurs."""
    return F.element_at(F.transform(F.array(value), make), 1)


def identified(text: Column) -> Column:
    """Identifiers of a text's sentences in order; of an unknown one of several lines, those of its lines."""
    known = known_sentences()
    identifiers = F.create_map(*[F.lit(x) for x in chain.from_iterable(known.items())])

    def named(words: Column) -> Column:
        out = words
        for begin, pattern, usual in reversed(NAMING):
            out = F.when(F.startswith(words, F.lit(begin)), F.regexp_replace(words, pattern, usual)).otherwise(out)
        return out

    # the set test is one hash lookup; only what passes it is looked up in the map
    def identify(sentence: Column) -> Column:
        words = F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")), OPENING, "under ")
        return given(words, lambda w: given(named(w), lambda s: F.when(s.isin(list(known)), identifiers[s]).when(
            s.rlike(r"\p{L}"), UNKNOWN).otherwise("")))

    def part(sentence: Column) -> Column:
        return given(identify(sentence), lambda found: F.when(
            (found == UNKNOWN) & F.contains(sentence, F.lit("\n")), F.transform(F.split(sentence, "\n"), identify)).otherwise(F.array(found)))
    return F.filter(F.flatten(F.transform(F.split(text, SENTENCE_END), part)), lambda i: i != "")


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` without their text, with the licences each whole text states.

    ``licenses`` lists them by SPDX name, sorted and comma-joined (empty if
    there are none); ``n_sentences`` counts the licence sentences found. Each
    row is judged on its own, without a shuffle. Null texts state nothing; a
    column of ``docs`` with the name of a new one is replaced.
    """
    notices = sorted(set(known_sentences().values()) - set(SENTENCES))
    found = identified(F.coalesce("text", F.lit("")))
    sequence = F.concat(F.lit(" "), F.array_join("__found", " "), F.lit(" "))
    stated = [(name, rule) for name, rules in RULES.items() for rule in rules] + [(name, [name]) for name in notices]
    matches = F.array(*[F.when(F.contains("__sequence", F.lit(f" {' '.join(rule)} ")), F.lit(name)) for name, rule in stated])
    kept = [c for c in docs.columns if c.lower() not in ("text", "licenses", "n_sentences")]
    return (docs.select(*[F.col(f"`{c}`") for c in kept], found.alias("__found"))
            .select(*[F.col(f"`{c}`") for c in kept], sequence.alias("__sequence"), F.size(F.filter("__found", lambda i: i != UNKNOWN)).cast("long").alias("n_sentences"))
            .select(*[F.col(f"`{c}`") for c in kept], F.when(F.col("n_sentences") == 0, "").otherwise(
                F.array_join(F.array_sort(F.array_distinct(F.array_compact(matches))), ",")).alias("licenses"), "n_sentences"))
