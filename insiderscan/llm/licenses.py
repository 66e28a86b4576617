"""Licence notices in documents, with DataFrame functions only.

Every text is read in overlapping windows. MinHash values of a window's word pairs retrieve the notices that hold them too,
and the exact share of such a notice's word pairs near the window decides. Licences that are only named, as in "under the MIT License", have too
few word pairs for that; their names are compared word by word. All of this happens within a row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderscan.llm.fingerprints import bound

_GNU = ("redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software "
        "Foundation, either version {} of the License, or (at your option) any later version")
_CC = "licensed under a Creative Commons Attribution-{} 4.0 International License"
_CC3 = "licensed under a Creative Commons Attribution-{} 3.0 Unported License"

#: Wording by which common licences are declared, or the opening of their text.
NOTICES = {
    "AGPL-3.0-or-later": _GNU.format("Affero General", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
               "accompanying documentation covered by this license",
    "CC-BY-3.0": "licensed under a Creative Commons Attribution 3.0 Unported License",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": _CC.format("NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-3.0": _CC3.format("NonCommercial-ShareAlike"),
    "CC-BY-NC-SA-4.0": _CC.format("NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _CC.format("NoDerivatives"),
    "CC-BY-SA-3.0": _CC3.format("ShareAlike"),
    "CC-BY-SA-4.0": _CC.format("ShareAlike"),
    "CC0-1.0": "has waived all copyright and related or neighboring rights to this work",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-2.0-or-later": _GNU.format("General", "2"),
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-3.0-or-later": _GNU.format("General", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.1-or-later": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0-or-later": _GNU.format("Lesser General", "3"),
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
BLOCK = 4


def _names() -> dict[str, list[str]]:
    """The usual names of each licence, identifiers included."""
    def versions(names: list[str], number: str) -> list[str]:
        return [f"{name} {v}{number}" for name in names for v in ("", "v", "v. ", "version ")]

    names = {
        "Apache-2.0": versions(["Apache", "Apache License", "Apache Software License"], "2"),
        "BSD": [f"{x} BSD {y}" for x in ("the", "a", "under") for y in ("License", "Licence", "style license")] + ["License: BSD"],
        "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
        "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
        "BSL-1.0": ["Boost Software License", "BSL 1.0"],
        "CC0-1.0": ["CC0 1.0", "under CC0", "Creative Commons Zero"],
        "ISC": ["ISC License", "ISC Licence", "License: ISC", "Identifier: ISC"],
        # A name of one word needs a neighbour; "mit" alone is a common German word.
        "MIT": ["MIT License", "MIT Licence", "der MIT-Lizenz", "License: MIT", "Licence MIT", "licencia MIT", "Identifier: MIT",
                "licensed under MIT", "released under MIT", "MIT licensed"],
        "MPL-2.0": versions(["MPL", "Mozilla Public License"], "2"),
        "Unlicense": ["the Unlicense", "License: Unlicense", "Identifier: Unlicense"],
    }
    for short, long, number in (("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"),
                                ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")):
        full = f"GNU {long} Public License"
        names[f"{short}-{number}" + ".0" * ("." not in number)] = versions([short, full, f"{full} ({short})"], number) + [
            f"{x} {short}v{number}" for x in ("under", "the", "GNU", "License:", "Licence", "licencia", "der")]
    spelled = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share-Alike"), "ND": ("NoDerivatives", "NoDerivs")}
    for terms in ([], ["SA"], ["NC"], ["ND"], ["NC", "SA"], ["NC", "ND"]):
        for number in ("3.0", "4.0"):
            short = "-".join(["CC-BY", *terms, number])
            names[short] = [short, *{" ".join(["Creative Commons Attribution", *(spelled[t][i] for t in terms), number]) for i in (0, 1)}]
    return names


NAMES = _names()
#: Said after a version where later ones are allowed too.
LATER = ["or later", "any later", "or newer", "or higher"]


def _pairs(text: Column) -> Column:
    """Hashes of the text's neighbouring words, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return bound(words, lambda w: F.when(F.size(w) > 1, F.transform(
        F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))
        .otherwise(F.array().cast("array<bigint>")))


def _smallest(pairs: Column, bands: int) -> Column:
    """The smallest value of the pairs under each of ``bands`` hash functions."""
    def least(p: Column, seed: int) -> Column:
        return F.array_min(F.transform(p, lambda x: F.xxhash64(x, F.lit(seed))))
    return bound(pairs, lambda p: F.array(*[least(p, seed) for seed in range(bands)]))


def _blocks(pairs: Column, bands: int) -> Column:
    """The smallest values of each run of ``BLOCK`` pairs; two runs make a window."""
    starts = F.when(F.size(pairs) > 0, F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: _smallest(F.slice(pairs, i * BLOCK + 1, BLOCK), bands))


def retrieval_chance(template_pairs: int, bands: int) -> float:
    """How likely a window that holds ``template_pairs`` of a template's word pairs retrieves it."""
    return 1 - (1 - min(template_pairs, BLOCK) / (2 * BLOCK)) ** bands


def _literal(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<bigint>")


def _telling(template, templates: list) -> list[int]:
    """Word pairs that tell a notice from those of other licences which share at least half of its pairs."""
    own = set(template["pairs"])
    alike = [set(t["pairs"]) for t in templates if t["license"] != template["license"] and 2 * len(own & set(t["pairs"])) >= len(own)]
    return [p for p in template["pairs"] if any(p not in other for other in alike)]


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, share: float = 0.9, bands: int = 10,
                  names: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence notices of each document: ``doc_id, license, share, word``.

    Reads ``doc_id`` and ``text`` and ignores other columns. A notice is found where at least ``share`` of its word pairs
    lie close together, among them all that tell it from similar notices, or where one of the licence's ``names`` stands,
    whatever the letter case, punctuation and line breaks. ``word`` is about where, counted in words.
    Each document and licence gives one row, for the place with the highest share, the first if several have it. Texts
    that are null, empty or shorter than two words hold none. Windows have 8 word pairs and start every 4. With 10 bands
    of one value each, a notice of five words is retrieved with a probability of 0.999, a longer one nearly always; names
    are always found. Where later versions are allowed too, only the ``-or-later`` licence is reported for that place.
    """
    names = names or (NAMES if notices is None else {})
    notices = notices or NOTICES
    # One row for each notice, name and ending.
    rows = [("notice", k, v) for k, v in notices.items()] + [("name", k, v) for k, vs in names.items() for v in vs] + [("later", "", v) for v in LATER]
    texts = docs.sparkSession.createDataFrame(rows, "kind string, license string, text string").coalesce(1)
    read = texts.select("kind", "license", _pairs(F.col("text")).alias("all")).select(
        "kind", "license", "all", F.array_distinct("all").alias("pairs"), F.size("all").alias("n"),
        F.when(F.col("kind") == "notice", F.flatten(_blocks(F.col("all"), bands))).alias("keys")).collect()
    templates, named, later = ([r for r in read if r["kind"] == kind] for kind in ("notice", "name", "later"))
    keys = sorted({k for t in templates for k in t["keys"]})
    firsts = sorted({t["all"][0] for t in named})
    endings = _literal(t["all"][0] for t in later)
    known = F.array(*[F.struct(F.lit(t["license"]).alias("license"), _literal(t["all"]).alias("pairs")) for t in named])
    wordings = F.array(*[F.struct(
        F.lit(t["license"]).alias("license"), _literal(t["pairs"]).alias("pairs"), _literal(_telling(t, templates)).alias("telling"),
        _literal(sorted({*t["keys"]})).alias("keys"), F.lit(t["n"]).alias("n")) for t in templates])
    none = F.array().cast("array<struct<license:string,share:double,word:int>>")

    def least(blocks: Column, i: Column) -> Column:
        """The smallest values of window ``i``, which two blocks make up."""
        return F.zip_with(F.get(blocks, i), F.coalesce(F.get(blocks, i + 1), F.get(blocks, i)), lambda a, b: F.least(a, b))

    def near(template: Column, pairs: Column, i: Column) -> Column:
        """The share of a notice's pairs that lie around window ``i``; 0 if one is missing that tells it from similar notices."""
        around = F.slice(pairs, F.greatest(F.lit(0), i * BLOCK - template["n"]) + 1, 2 * BLOCK + 2 * template["n"])
        share = bound(around, lambda x: F.when(F.size(F.array_except(template["telling"], x)) == 0, F.size(
            F.array_intersect(template["pairs"], x)) / F.size(template["pairs"])).otherwise(0.0))
        return F.struct(template["license"].alias("license"), share.alias("share"), (i * BLOCK).alias("word"))

    def noticed(pairs: Column, blocks: Column) -> Column:
        """Notices near the windows that share a value with them; no other notice is compared."""
        windows = F.filter(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(blocks) - 1)),
                           lambda i: F.exists(least(blocks, i), lambda k: k.isin(keys)))
        hits = F.flatten(F.transform(windows, lambda i: bound(least(blocks, i), lambda values: F.transform(
            F.filter(wordings, lambda t: F.arrays_overlap(t["keys"], values)), lambda t: near(t, pairs, i)))))
        return F.filter(hits, lambda x: x["share"] >= share)

    def called(pairs: Column) -> Column:
        """Licences whose names stand in the text, at each place."""
        def at(i: Column) -> Column:
            def name(t: Column) -> Column:
                after = F.slice(pairs, i + F.size(t["pairs"]) + 1, 8)
                return F.struct(F.when(t["license"].contains("GPL") & F.arrays_overlap(after, endings), F.concat(t["license"], F.lit("-or-later")))
                                .otherwise(t["license"]).alias("license"), F.lit(1.0).alias("share"), i.alias("word"))
            return F.transform(F.filter(known, lambda t: F.slice(pairs, i + 1, F.size(t["pairs"])) == t["pairs"]), name)
        places = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(firsts), i)), lambda i: i.isNotNull())
        return F.when(F.exists(pairs, lambda p: p.isin(firsts)), F.flatten(F.transform(places, at))).otherwise(none)

    def one_each(hits: Column) -> Column:
        """The best place of each licence, without those that a licence for later versions covers."""
        left = F.filter(hits, lambda x: ~F.exists(hits, lambda y: (y["license"] == F.concat(x["license"], F.lit("-or-later")))
                                                  & (F.abs(y["word"] - x["word"]) <= 4 * BLOCK)))
        return bound(left, lambda all_: F.transform(F.array_distinct(F.transform(all_, lambda x: x["license"])), lambda name: bound(
            F.array_max(F.transform(F.filter(all_, lambda x: x["license"] == name), lambda x: F.struct(x["share"].alias("share"), (-x["word"]).alias("at")))),
            lambda x: F.struct(name.alias("license"), x["share"].alias("share"), (-x["at"]).alias("word")))))

    def found(pairs: Column) -> Column:
        hits = bound(_blocks(pairs, bands), lambda blocks: noticed(pairs, blocks))
        return bound(F.concat(hits, called(pairs)) if named else hits, lambda all_: F.when(F.size(all_) > 0, one_each(all_)))

    # The outer form keeps Spark from computing the whole expression once more to filter on it.
    return (docs.select("doc_id", F.explode_outer(bound(_pairs(F.col("text")), found)).alias("x"))
            .where(F.col("x.license").isNotNull()).select("doc_id", "x.license", "x.share", "x.word"))
