"""Licence texts and notices inside documents.

Texts are normalised: letters and digits stay, in lower case, articles go, and all else separates words.
They are compared by the Dice coefficient over the different pairs of neighbouring words, twice the shared
pairs over the pairs of both. Two texts can reach a likeness of t only if one has between
t / (2 - t) and (2 - t) / t times the pairs of the other, so most are never compared.

A document's lines, its paragraphs and its whole text are compared with complete licences and their
distinctive paragraphs. The words after "licensed under" and the like are compared with the names of
licences, wherever they stand in a line. Everything happens within a row, in Spark's own expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences in notices. A name without a version stands for the family.
NAMES = {
    "Apache": ["Apache License", "Apache"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2 License", "Apache v2"],
    "MIT": ["MIT License", "MIT"],
    "BSD": ["BSD License", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License", "ISC"],
    "MPL": ["Mozilla Public License", "MPL"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal"],
}
#: Licences that are named by rule: the name, its short form and the versions.
GNU = [("GNU General Public License", "GPL", ["2", "3"]), ("GNU Lesser General Public License", "LGPL", ["2.1", "3"]), ("GNU Affero General Public License", "AGPL", ["3"])]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: What stands before the name of a licence. "A work licensed under" speaks of any work, as licences do.
BEFORE_NAME = (
    r"(?<!\ba work )(?:(?:licensed|released|distributed|available|provided|published|offered|issued|shared|covered) +under|spdx +license +identifier)"
    r"(?: +the)?(?: +terms)?(?: +and +conditions)?(?: +of)?"
)

#: Notices that licences ask to put into files, without names and years. The GNU ones are in _gnu_notice().
PARAGRAPHS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}
#: The section that the Affero licence has beyond the general one.
AFFERO = (
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently "
    "offer all users interacting with it remotely through a computer network (if your version supports such interaction) an "
    "opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a "
    "network server at no charge, through some standard or customary means of facilitating copying of software."
)

ARTICLES = ["the", "a", "an"]


def _id(short: str, version: str) -> str:
    return f"{short}-{version}" if "." in version else f"{short}-{version}.0"


def _gnu_notice(what: str, name: str, version: str) -> str:
    return (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


def default_names() -> list[tuple[str, str]]:
    """(licence, name) of all names that notices use."""
    out = [(k, name) for k, names in NAMES.items() for name in names]
    for name, short, versions in GNU:
        out += [(short, name), (short, short)]
        for v in versions:
            forms = {v, v if "." in v else f"{v}.0"}
            out += [(_id(short, v), form.format(n=name, s=short, v=x)) for x in sorted(forms) for form in (
                "{n}, version {v}", "{n} v{v}", "{n} {v}", "version {v} of the {n}", "{s} version {v}", "{s} v{v}", "{s}v{v}", "{s}-{v}")]
    for short, name in CREATIVE_COMMONS.items():
        out += [(f"CC-{short}", f"CC {short}"), (f"CC-{short}", f"Creative Commons {name} License")]
        out += [(f"CC-{short}-4.0", form) for form in (
            f"CC {short} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0 License", f"Creative Commons {name} 4.0")]
    return out


def default_templates() -> list[tuple[str, str]]:
    """(licence, text) of complete licences and of their distinctive paragraphs."""
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    general = dict(whole)["GPL-3.0"]
    affero = re.sub(r"(?i)GNU\s+General\s+Public", "GNU Affero General Public", general) + AFFERO
    notices = [(_id(short, v), _gnu_notice(what, name, v)) for name, short, versions in GNU for v in versions for what in ("program", "library")]
    return sorted(whole) + [("AGPL-3.0", affero), ("AGPL-3.0", AFFERO)] + notices + [(k, text) for k, texts in PARAGRAPHS.items() for text in texts]


def _pairs(text: str) -> list[str]:
    """The different pairs of neighbouring words, in the order of the text."""
    words = [w for w in re.findall(r"[^\W_]+", text.lower().replace("licence", "license")) if w not in ARTICLES]
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def _signal_words(templates: list[tuple[str, str]], least: float) -> list[str]:
    """Words of which any text like enough to a template has at least one.

    Such a text lacks a share of 1 - least / (2 - least) of the template's pairs at most, so it has
    one of any set of more pairs than that. Chosen are those with the longest words, as these are rare.
    """
    out = set()
    for _, text in templates:
        pairs = _pairs(text)
        chosen = sorted(pairs, key=lambda p: (-max(map(len, p.split())), p))[: int(len(pairs) * (1 - least / (2 - least))) + 1]
        out.update(max(p.split(), key=len) for p in chosen)
    return sorted(out)


def _known(templates: list[tuple[str, str]], least: float) -> Column:
    rows = []
    for name, text in templates:
        if n := len(pairs := _pairs(text)):
            rows.append({"name": name, "n": n, "pairs": pairs, "low": n * least / (2 - least), "high": n * (2 - least) / least})
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<name:string,n:int,pairs:array<string>,low:double,high:double>>")


def _own_pairs(words: Column) -> Column:
    kept = F.filter(words, lambda w: ~w.isin(ARTICLES))
    return _once(kept, lambda w: F.array_distinct(F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))))


def _best(own: Column, known: Column) -> Column:
    """The template most like a text with these pairs; of equals the longest, then the last name."""
    n = F.size(own)
    near = F.filter(known, lambda t: n.between(t["low"], t["high"]))
    score = lambda t: 2 * F.size(F.array_intersect(own, t["pairs"])) / (n + t["n"])
    return F.array_max(F.transform(near, lambda t: F.struct(score(t).alias("score"), t["n"].alias("n"), t["name"].alias("licence"))))


def scan(
    docs: DataFrame,
    text: str = "text",
    templates: list[tuple[str, str]] | None = None,
    names: list[tuple[str, str]] | None = None,
    least: float = 0.8,
) -> DataFrame:
    """docs with `licences`: array<struct<licence, score>>, the best score of each licence found.

    A line, paragraph, text or name counts for the template most like it, if the likeness is at least
    `least`. Null and empty texts hold none; rows stay one for one, and a column of docs named
    `licences` is replaced. Templates travel with the plan: they are meant to be some hundreds of
    licences and notices, not a corpus.
    """
    templates = default_templates() if templates is None else templates
    names = default_names() if names is None else names
    plain = F.regexp_replace(F.replace(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}\n]+", " ")

    def search(t: Column) -> Column:
        found = [part for part, given in ((_like_templates(t, templates, least), templates), (_named(t, names, least), names)) if given]
        return F.filter(F.concat(*found), lambda m: m["score"] >= least) if found else _nothing()

    def summary(found: Column) -> Column:
        score = lambda name: F.array_max(F.filter(found, lambda x: x["licence"] == name))["score"]
        return F.transform(F.array_sort(F.array_distinct(found["licence"])), lambda k: F.struct(k.alias("licence"), score(k).alias("score")))

    return docs.withColumn("licences", _once(_once(plain, search), summary))


def _like_templates(plain: Column, templates: list[tuple[str, str]], least: float) -> Column:
    """The best template for each line, each paragraph and the whole of a normalised text."""
    smallest = min((n for _, t in templates if (n := len(_pairs(t)))), default=1) * least / (2 - least)
    known, signals = _known(templates, least), F.lit(_signal_words(templates, least))
    parts = F.concat(F.split(plain, "\n"), F.split(plain, r"\n ?\n"), F.array(plain))
    parts = F.array_distinct(F.transform(parts, lambda p: F.trim(F.replace(p, F.lit("\n"), F.lit(" ")))))
    spaces = lambda p: F.length(p) - F.length(F.replace(p, F.lit(" ")))
    words = F.transform(F.filter(parts, lambda p: spaces(p) >= smallest), lambda p: F.split(p, " +"))
    likely = F.filter(words, lambda w: F.arrays_overlap(w, signals))
    # Most texts have no such word at all, and are not cut into parts.
    some = F.arrays_overlap(F.split(plain, r"[ \n]+"), signals)
    return F.when(some, F.transform(F.transform(likely, _own_pairs), lambda own: _best(own, known))).otherwise(_nothing())


def _named(plain: Column, names: list[tuple[str, str]], least: float) -> Column:
    """The best name for the words after each "licensed under", of whatever number."""
    # The word before the name makes a pair even of a name of one word.
    known = _known([(k, f"under {name}") for k, name in names], least)
    longest = max((len(name.split()) for _, name in names), default=1) + 3
    line = F.replace(plain, F.lit("\n"), F.lit(" "))
    after = F.regexp_extract_all(line, F.lit(rf"(?<![^ ])(?={BEFORE_NAME}((?: +[\p{{L}}\p{{N}}]+){{1,{longest}}}))"), 1)
    words = F.transform(after, lambda a: F.split(F.concat(F.lit("under"), a), " +"))
    heads = lambda w: F.transform(F.sequence(F.lit(2), F.size(w)), lambda k: _own_pairs(F.slice(w, 1, k)))
    found = F.transform(words, lambda w: F.array_max(F.transform(heads(w), lambda own: _best(own, known))))
    return F.when(plain.contains("under") | plain.contains("spdx"), found).otherwise(_nothing())


def _nothing() -> Column:
    """No match, of the type that _best() gives."""
    return F.expr("cast(array() as array<struct<score:double,n:int,licence:string>>)")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use() names it."""
    return F.transform(F.array(value), use)[0]
