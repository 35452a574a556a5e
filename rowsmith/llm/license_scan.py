"""Licence statements in texts: licences that are named, and passages of their notices and texts.

A named licence is a name, with its version, behind words such as "licensed under" or "terms
of the"; one pattern reads them all.  Passages are found by MinHash bands over text windows.

Templates and texts are cut into five-word shingles.  For each window size, texts are read
in overlapping windows and templates at every offset, so a statement meets a template
window of its own size and place.  Each window gives one minimum hash per band; a shared
band retrieves the template.  With ``N_BANDS`` bands, windows that share 60 percent of their
shingles meet in at least one with a probability above 0.999, and equal windows always do.
A retrieved template counts when the text holds at least ``LEAST_CONTAINED`` of its
shingles, counted exactly, and the words that tell it from its relatives (in brackets).
Templates of fewer words than a shingle are looked for as they are, word for word.

A text can only hold so much of a template if it has one of the template's anchor words,
which are chosen so that the shingles without any are too few.  Texts without anchors are
skipped at once; this loses nothing.

Everything is a built-in expression.  Null, empty and short texts have no licences.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.75
WINDOWS = (1, 4, 16)
# Bands so that windows of 60 percent likeness are missed less than once in a thousand.
N_BANDS = math.ceil(math.log(0.001) / math.log(1 - 0.6))

# Passages by which texts state a licence.  At least one shingle around each bracket must be in the text.
TEMPLATES = {
    "All rights reserved": "All rights reserved",
    "Apache-2.0 notice": "Licensed under the [Apache License, Version 2].0 (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0 text": "[Apache License Version 2].0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS "
                       "FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met",
    "BSD-3-Clause endorsement": "nor the names of its contributors may be used to endorse or promote products derived "
                                "from this software without specific prior written permission",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted",
    "BSL-1.0 grant": "Permission is hereby granted, free of charge, to any [person or organization] obtaining a copy of "
                     "the software and accompanying documentation covered by this license",
    "Zlib text": "In no event will the authors be held liable for any damages arising from the use of this software. "
                 "Permission is granted to anyone to use this software for any purpose",
    "Unlicense text": "This is free and unencumbered software released into the public domain",
    "MPL-2.0 text": "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, "
                    "or owns [Covered Software]",
    **{f"{short} notice": f"you can redistribute it and/or modify it under the [terms of the GNU {kind} Public License "
                          "as published by the Free Software Foundation"
       for short, kind in (("GPL", "General]"), ("LGPL", "Lesser] General"), ("AGPL", "Affero] General"))},
    **{f"{name} text": f"{kind} GENERAL PUBLIC LICENSE Version] [{version}] Copyright (C)"
       for name, kind, version in (
           ("GPL-2.0", "[GNU", "2, June 1991"), ("GPL-3.0", "[GNU", "3, 29 June 2007"),
           ("LGPL-2.0", "GNU [LIBRARY", "2, June 1991"), ("LGPL-2.1", "GNU [LESSER", "2.1, February 1999"),
           ("LGPL-3.0", "GNU [LESSER", "3, 29 June 2007"), ("AGPL-3.0", "GNU [AFFERO", "3, 19 November 2007"))},
}

_CC_TERMS = {"": "", "-NC": " non commercial", "-SA": " share alike", "-ND": " no derivatives",
             "-NC-SA": " non commercial share alike", "-NC-ND": " non commercial no derivatives"}
# Licences with numbered versions, and those without, by the names that texts use for them.
VERSIONED = {
    "GPL": ("gnu general public license", "general public license", "gnu gpl", "gpl"),
    "LGPL": ("gnu lesser general public license", "gnu library general public license",
             "lesser general public license", "gnu lgpl", "lgpl"),
    "AGPL": ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"),
    "Apache": ("apache software license", "apache license", "apache"),
    "MPL": ("mozilla public license", "mpl"),
    "EPL": ("eclipse public license", "epl"),
    "Artistic": ("artistic license",),
    "BSL": ("boost software license",),
    "CC0": ("creative commons zero", "creative commons cc0", "cc0"),
    **{f"CC-BY{short}": (f"creative commons attribution{terms}", f"creative commons by{short.lower().replace('-', ' ')}",
                         f"cc by{short.lower().replace('-', ' ')}") for short, terms in _CC_TERMS.items()},
}
UNVERSIONED = {
    "MIT": ("mit license", "expat license", "mit"),
    "BSD-2-Clause": ("2 clause bsd", "two clause bsd", "simplified bsd", "bsd 2 clause"),
    "BSD-3-Clause": ("3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd", "bsd 3 clause"),
    "BSD": ("bsd license", "bsd style license", "bsd"),
    "ISC": ("isc license", "isc"),
    "Zlib": ("zlib license", "zlib"),
    "Unlicense": ("the unlicense", "unlicense"),
}
# Names of other things too: behind a mere "under" they need the word license.
_AMBIGUOUS = ("apache", "mit", "bsd", "isc", "zlib")
_LICENSE_OF = {name: own for known in (VERSIONED, UNVERSIONED) for own, names in known.items() for name in names}


def _naming_pattern() -> str:
    """Finds a licence that is named: groups are the word before, a version before, the name, and a version behind."""
    gap = "[^a-z0-9]++"
    end = "(?![a-z0-9])"
    number = r"(\d(?:\.\d)?)(?![a-z0-9]|\.\d)"
    filler = f"(?:{gap}(?:under|by|the|this|an?|terms|conditions|and|of|is|either|both){end}){{0,8}}+"
    published = "".join(gap + word for word in "as published by the free software foundation".split())
    # Longer names first, so that "cc by nc" is not read as "cc by".
    names = "|".join(name.replace("license", "licen[cs]e").replace("derivatives", "deriv(?:ative)?s")
                     .replace(" ", "[^a-z0-9]*+") for name in sorted(_LICENSE_OF, key=lambda n: (-len(n), n)))
    return (f"(?<![a-z0-9])(licen[cs]ed?|identifier|released|under|terms){end}{filler}"
            rf"(?:{gap}version{gap}{number}{gap}of(?:{gap}the)?)?{gap}({names})(?=v?\d|[^a-z0-9]|$)"
            f"(?:(?:{gap}(?:public{gap})?licen[cs]e)?(?:{gap}[al]?gpl)?(?:{published})?(?:{gap}either)?"
            rf"(?:[^a-z0-9]*+(?:version|v)[^a-z0-9]*+|[\s_(-]{{0,2}}){number})?")


def named_licenses(text: Column) -> Column:
    """The licences that a text in lower case names as its own, with their versions."""
    pattern = F.lit(_naming_pattern())
    known = F.create_map(*[F.lit(x) for name, own in _LICENSE_OF.items() for x in (name.replace(" ", ""), own)])

    def read(found: Column) -> Column:
        before, early, name, late = (F.regexp_extract(found, _naming_pattern(), k) for k in (1, 2, 3, 4))
        name = F.regexp_replace(F.regexp_replace(F.regexp_replace(
            name, "[^a-z0-9]+", ""), "licence", "license"), "derivs", "derivatives")
        own, version = F.element_at(known, name), F.concat(early, F.when(early == "", late).otherwise(""))
        version = F.when(version.contains("."), version).otherwise(F.concat(version, F.lit(".0")))
        numbered = own.isin(*VERSIONED) & (F.concat(early, late) != "")
        return F.when(~(before.isin("under", "terms") & name.isin(*_AMBIGUOUS)),
                      F.when(numbered, F.concat(own, F.lit("-"), version)).otherwise(own))

    return F.array_compact(F.array_distinct(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), read)))


def _words(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def _bracket_starts(template: str) -> list[list[int]]:
    """For each bracket, the numbers (from 1) of the shingles that hold all of its words."""
    starts, before, n = [], 0, len(_words(template))
    for k, part in enumerate(re.split(r"[\[\]]", template)):
        size = len(_words(part))
        if k % 2:
            starts.append([i + 1 for i in range(max(0, before + size - SHINGLE_WORDS), before + 1)
                           if i + SHINGLE_WORDS <= n])
        before += size
    return starts


def with_shingles(texts: DataFrame, column: str, found_column: str) -> DataFrame:
    """Replace ``column`` with hashes of every five words in a row; words are runs of ASCII
    letters and digits, in lower case."""
    # The words are a column of their own, so that they are not made anew for each shingle.
    words = F.filter(F.split(F.lower(column), "[^a-z0-9]+"), lambda w: w != "")
    starts = F.when(F.size("_words") >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size("_words") - SHINGLE_WORDS + 1))
    found = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, F.lit(SHINGLE_WORDS))))
    return texts.withColumn("_words", words).withColumn(
        found_column, F.coalesce(found, F.array().cast("array<bigint>"))).drop("_words", column)


def band_hashes(found: Column, window: int, step: int) -> Column:
    """One hash per window and band: the least of the window's shingles under the band's order."""
    starts = F.when(F.size(found) > 0, F.sequence(F.lit(1), F.greatest(F.size(found) - window + 1 + step - 1, F.lit(1)),
                                                  F.lit(step)))
    bands = F.array(*[F.lit(b) for b in range(N_BANDS if window > 1 else 1)])
    return F.flatten(F.transform(starts, lambda i: F.transform(bands, lambda band: F.xxhash64(
        F.lit(window), band, F.array_min(F.transform(F.slice(found, i, F.lit(window)),
                                                     lambda s: F.xxhash64(s, band)))))))


def _window(n_shingles: int) -> int:
    return max(w for w in WINDOWS if w <= n_shingles)


def anchor_words(templates: dict[str, str], least: float = LEAST_CONTAINED) -> list[str]:
    """Words such that a text with ``least`` of a template's shingles has one of them: in each
    template, the shingles without an anchor are fewer than that."""
    chosen: list[str] = []
    for text in templates.values():
        words = _words(text)
        rows = [set(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
        while len({frozenset(r) for r in rows if not r & set(chosen)}) >= least * len(rows):
            open_rows = [r for r in rows if not r & set(chosen)]
            # Long words are rare ones.
            chosen.append(max({w for r in open_rows for w in r}, key=lambda w: (len(w), w)))
    return sorted(chosen)


def find_licenses(documents: DataFrame, templates: dict[str, str] | None = None, id_column: str = "doc_id",
                  column: str = "text") -> DataFrame:
    """One row per text and licence statement in it: ``id_column``, license and contained
    (the share of the template's shingles that the text holds; 1 for named licences and short templates).

    With ``templates``, only those are looked for.
    """
    text = F.lower(column)
    stated = [named_licenses(text)] if templates is None else []
    templates = TEMPLATES if templates is None else templates
    if not all(_words(t) for t in templates.values()):
        raise ValueError(f"templates without words: {[k for k, t in templates.items() if not _words(t)]}")
    short = {k: "[^a-z0-9]+".join(_words(t)) for k, t in templates.items() if len(_words(t)) < SHINGLE_WORDS}
    stated += [F.array_compact(F.array(F.when(text.rlike(f"(?<![a-z0-9]){words}(?![a-z0-9])"), F.lit(k))))
               for k, words in short.items()]
    stated = F.concat(*stated) if stated else F.array().cast("array<string>")
    templates = {k: t for k, t in templates.items() if k not in short}
    if not templates:
        return documents.select(id_column, F.explode(stated).alias("license"), F.lit(1.0).alias("contained"))

    spark = documents.sparkSession
    rows = [(k, t, _bracket_starts(t)) for k, t in templates.items()]
    known = with_shingles(spark.createDataFrame(rows, "license string, statement string, starts array<array<int>>"),
                          "statement", "row").withColumn("template", F.array_distinct("row")).withColumn(
        "brackets", F.transform("starts", lambda own: F.transform(own, lambda i: F.element_at("row", i))))
    sizes = {k: len(_words(t)) - SHINGLE_WORDS + 1 for k, t in templates.items()}
    by_size = [known.where(F.col("license").isin([k for k, n in sizes.items() if _window(n) == w])).select(
        "license", F.explode(band_hashes(F.col("row"), w, 1)).alias("band")) for w in WINDOWS]
    bands = by_size[0].unionByName(by_size[1]).unionByName(by_size[2]).distinct().groupBy("band").agg(
        F.collect_list("license").alias("licenses")).collect()
    listed = F.split(F.lit(",".join(str(r["band"]) for r in bands)), ",").cast("array<bigint>")
    owners = F.split(F.lit("\n".join("\t".join(r["licenses"]) for r in bands)), "\n")

    anchored = text.rlike(r"(?<![a-z0-9])(?:" + "|".join(anchor_words(templates)) + ")(?![a-z0-9])")
    read = with_shingles(documents.select(id_column, column, stated.alias("stated")).where(
        (F.size("stated") > 0) | anchored), column, "found")
    met = F.array_intersect(F.concat(*[band_hashes(F.col("found"), w, max(1, w // 2)) for w in WINDOWS]), listed)
    names = F.array_distinct(F.flatten(F.transform(met, lambda band: F.split(
        F.element_at(owners, F.array_position(listed, band).cast("int")), "\t"))))
    names = F.coalesce(names, F.array().cast("array<string>"))
    hits = F.concat(*[F.transform(found, lambda name: F.struct(name.alias("license"), F.lit(exact).alias("exact")))
                      for found, exact in ((F.col("stated"), True), (names, False))])
    retrieved = read.select(id_column, "found", F.explode(hits).alias("hit")).select(id_column, "found", "hit.*")
    verified = retrieved.join(F.broadcast(known.select("license", F.lit(False).alias("exact"), "template", "brackets")),
                              ["license", "exact"], "left").where(
        F.col("exact") | F.forall("brackets", lambda bracket: F.arrays_overlap(bracket, F.col("found"))))
    contained = F.when(F.col("exact"), 1.0).otherwise(
        F.size(F.array_intersect("template", "found")) / F.size("template"))
    return verified.select(id_column, "license", contained.alias("contained")).where(
        F.col("contained") >= LEAST_CONTAINED)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements in every document."""
    return find_licenses(read_table(spark, folder, "documents", ["doc_id", "text"]))
