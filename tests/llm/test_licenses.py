"""Licences recognised in notices and wrapped licence texts."""

import textwrap

from dispensary.llm.licenses import RULES, SENTENCES, find_licenses


def test_stated_licenses(spark):
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty")]
    cases = {
        "Some words\nReleased under the MIT License.": "MIT",
        "Text. Licensed under CC BY-NC 4.0. This work is licensed under the GNU General Public License, version 3.": "CC-BY-NC-4.0,GPL-3.0",
        "# SPDX-License-Identifier: Apache-2.0\ncode": "Apache-2.0",
        "\n".join(textwrap.fill(s, 60) for s in bsd): "BSD-3-Clause",
        "\n".join(textwrap.fill(s, 60) for s in bsd if s != SENTENCES["bsd-names"]): "BSD-2-Clause",
        "\n".join([bsd[1], bsd[0], *bsd[2:]]): "",
        "We talked about the MIT License.": "",
        "": "", "word " * 200_000: "",
    }
    rows = [(i, t, "x") for i, t in enumerate(cases)] + [(None, None, "x"), (0, list(cases)[0], "x")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string")).collect()
    assert [(r.doc_id, r.licenses) for r in found] == [(i, cases.get(t, "")) for i, t, _ in rows]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_usual_file_headers(spark):
    """Every rule is met by its licence's text in comments below a copyright line without a full stop."""
    def paragraphs(rule):
        bullets = {"bsd-source": "1. ", "bsd-binary": "2. ", "bsd-names": "3. "}
        if rule[0].startswith(("apache", "gpl")):
            return [" ".join(SENTENCES[k] for k in rule)]
        return [bullets.get(k, "") + SENTENCES[k] for k in rule]

    cases = []
    for licence, rules in RULES.items():
        for rule in rules:
            for width in (70, 1000):
                lines = "\n\n".join(textwrap.fill(p, width) for p in ["Copyright (c) 2020 A. Writer", *paragraphs(rule)]).split("\n")
                for mark in ("", "# ", "// ", " * "):
                    cases.append(("\n".join((mark + x).rstrip() for x in lines) + "\n\ncode", licence))
    cases += [("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
               "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", "MPL-2.0")]
    cases += [(f"// SPDX-License-Identifier: {name}{end}\ncode", name)
              for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0") for end in ("", "-only", "-or-later")]
    found = find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()
    wrong = [(cases[r.doc_id], r.licenses) for r in found if r.licenses != cases[r.doc_id][1]]
    assert not wrong, wrong[:3]


def test_named_holders_and_further_clauses(spark):
    bsd = {k: SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty")}
    held = bsd | {"bsd-names": bsd["bsd-names"].replace("the copyright holder", "Example Inc."),
                  "bsd-warranty": bsd["bsd-warranty"].replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "THE REGENTS AND CONTRIBUTORS")}
    several = held | {"bsd-names": "3. " + held["bsd-names"].replace("Neither the name of", "Neither the names of A. Writer and")}
    advertising = {k: v for k, v in bsd.items() if k != "bsd-names"}
    advertising["bsd-binary"] += "\n\n3. All advertising materials must name the authors."
    library = " ".join(SENTENCES[k] for k in ("gpl-free-2", "gpl-lesser-terms", "gpl-version-2.1")).replace("This program", "This library")
    cases = [(held, "BSD-3-Clause"), (several, "BSD-3-Clause"), (advertising, ""), ({"": library}, "LGPL-2.1"),
             ({"": SENTENCES["gpl-affero-free"].replace("This program", "This file")}, "AGPL-3.0")]
    texts = [(i, "\n\n".join("\n".join(f"# {line}" for line in textwrap.wrap(p, 66)) for p in text.values())) for i, (text, _) in enumerate(cases)]
    found = find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r.licenses for r in found] == [licence for _, licence in cases]
