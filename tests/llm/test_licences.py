"""Licence scan against a plain comparison of every part with every template."""

import re

import pytest

from cartwise.llm import licences

WHOLE = {k: t for k, t in reversed(licences.default_templates())}
PERMIT = licences.PARAGRAPHS["MIT"][0]
# Made up for the test: notices, a wrapped and edited paragraph, and prose that only sounds alike.
TEXTS = [
    None, "", "\n \n", "Intro.\nReleased under the MIT License.\nMore.", "LICENSED UNDER CC BY-NC 4.0",
    "Before\n\n" + PERMIT.replace(" of ", "\nof ").replace("publish, ", "") + "\n\nAfter words",
    "This licence was released under protest by the court.", "word " * 5000, "Licensed under the Apache License, Version 2.0\nReleased under the MIT License",
    WHOLE["BSD-2-Clause"].replace("COPYRIGHT HOLDERS", "AUTHORS"), "the the the", "licensed under", "licensed under the",
]
NOTICES = {
    "Distributed under the MIT License.": ["MIT"],
    "(c) 2021 Example Ltd. Released under the MIT licence. All rights reserved.": ["MIT"],
    "# SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "Available under the GNU General Public License.": ["GPL"],
    "It is published under the terms of the GNU Lesser General\nPublic License, version 2.1, or later": ["LGPL-2.1"],
    "licensed under Apache-2.0 or, at your option, released under MIT": ["Apache-2.0", "MIT"],
    "Licensed under the Apache License, Version 1.1": ["Apache"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
    "The prisoner was released under the terms of a treaty.": [],
    "Heat is provided under the floor.": [],
}


def dice(own, other):
    return 2 * len({*own} & {*other}) / max(len(own) + len(other), 1)


def plain(text, least=0.8):
    best = {}

    def count(rows):
        if rows and (top := max(rows))[0] >= least:
            best[top[2]] = max(top[0], best.get(top[2], 0))

    for part in {*text.split("\n"), *re.split(r"\n\s*\n", text), text}:
        own = licences._pairs(part)
        count([(dice(own, p), len(p), k) for k, t in licences.default_templates() if (p := licences._pairs(t))])
    words = " ".join(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    for m in re.finditer(licences.BEFORE_NAME, words):
        after = words[m.end() :].split()
        heads = [licences._pairs("under " + " ".join(after[:k])) for k in range(1, 20)]
        count([(dice(h, p), len(p), k) for k, t in licences.default_names() for h in heads if (p := licences._pairs("under " + t))])
    return sorted(best.items())


def test_scan_equals_comparing_everything(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS * 2)], "doc_id int, text string, Licences string")
    rows = licences.scan(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert [(x.licence, round(x.score, 9)) for x in r.licences] == [(n, round(s, 9)) for n, s in plain(r.text or "")], r.text
    assert licences.scan(docs, templates=[], names=[]).first().licences == []


def test_notices_are_found_within_lines(spark):
    rows = licences.scan(spark.createDataFrame([(t,) for t in NOTICES], "text string")).collect()
    assert {r.text: [x.licence for x in r.licences] for r in rows} == NOTICES


@pytest.mark.parametrize("name, short, version", [(n, s, v) for n, s, versions in licences.GNU for v in versions])
def test_related_licences_are_told_apart(spark, name, short, version):
    notice = f"# This program is free software; you can redistribute it and/or modify\n# it under the terms of the {name}\n" \
        f"# as published by the Free Software Foundation; either version {version}\n# of the License, or (at your option) any later version.\n"
    licence = licences._id(short, version)
    rows = licences.scan(spark.createDataFrame([("Copyright someone\n\n" + notice,), (WHOLE[licence],)], "text string")).collect()
    assert [x.licence for x in rows[0].licences] == [licence]


def test_complete_texts_are_named(spark):
    whole = {k: t for k, t in licences.default_templates() if len(t) > 600}
    rows = licences.scan(spark.createDataFrame([*whole.items()], "name string, text string")).collect()
    assert {r["name"]: [x.licence for x in r.licences] for r in rows} == {k: [k] for k in whole}
