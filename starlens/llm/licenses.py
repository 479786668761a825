"""Find licence statements by ordered signature rules.

Rules are regular expressions over the words of a text, the surest first.  Those
for a licence's name are made from a table of licences and a table of phrasings;
those for a licence's own wording are written one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are looked for in every text, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The name of a program stands for its licence only beside a word that says so:
# "Python 3" and "available under PostgreSQL" state none.
PRODUCT = "(?:(?<= (?:identifier|licen[cs]ed?)(?: is| as| under)?(?: the)?(?: terms of)?(?: the)? ){0}|{0}(?=(?: version)?(?: [0-9]+)* licen[cs]e))"

# Licences: label, words that each of the names contains, names and versions.
LICENSES = [
    ("mit", "mit", "mit", ""),
    ("mit", "expat", "expat", ""),
    ("apache", "apache", "apache(?: software)?", "1 0|1 1|2 0|(?<=[ v])2(?! [0-9])"),
    ("apache", "apache2", "apache2", ""),
    ("apache", "asl", "asl", "1 0|1 1|2 0|(?<=v)2"),
    ("gpl", "gpl", "gnu gpl|gpl", "1 0|2 0|3 0|1|2|3"),
    ("gpl", "general public", "(?:gnu )?general public", "1 0|2 0|3 0|1|2|3"),
    ("lgpl", "lgpl", "gnu lgpl|lgpl", "2 0|2 1|3 0|2|3"),
    ("lgpl", "lesser general public", "(?:gnu )?lesser general public", "2 0|2 1|3 0|2|3"),
    ("lgpl", "library general public", "(?:gnu )?library general public", "2 0|2"),
    ("agpl", "agpl", "gnu agpl|agpl", "1 0|3 0|1|3"),
    ("agpl", "affero general public", "(?:gnu )?affero general public", "1 0|3 0|3"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation", "1 1|1 2|1 3"),
    ("bsd-2-clause", "bsd", "bsd 2 clause|2 clause bsd|simplified bsd", ""),
    ("bsd-2-clause", "freebsd", PRODUCT.format("freebsd"), ""),
    ("bsd-3-clause", "bsd", "bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd", ""),
    ("bsd-4-clause", "bsd", "bsd 4 clause|4 clause bsd|original bsd", ""),
    ("bsd", "bsd", "bsd(?: style)?", ""),
    ("mpl", "mpl", "mpl", "1 0|1 1|2 0|1|2"),
    ("mpl", "mozilla public", "mozilla public", "1 0|1 1|2 0"),
    ("epl", "eclipse public", "eclipse public", "1 0|2 0"),
    ("cpl", "common public", "common public", "1 0"),
    ("cddl", "cddl", "cddl", "1 0|1 1"),
    ("cddl", "common development and distribution", "common development and distribution", "1 0|1 1"),
    ("eupl", "european union public", "european union public", "1 0|1 1|1 2"),
    ("artistic", "artistic", "artistic", "1 0|2 0"),
    ("isc", "isc", "isc", ""),
    ("zlib", "zlib", "zlib(?: libpng)?", ""),
    ("boost", "boost software", "boost software", "1 0"),
    ("unlicense", "unlicense", "unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", "2"),
    ("python", "python software foundation", "python software foundation", "2|3"),
    ("python", "python", PRODUCT.format("python"), "2|3"),
    ("openssl", "openssl", PRODUCT.format("openssl"), ""),
    ("ofl", "open font", "(?:sil )?open font", "1 0|1 1"),
    ("odbl", "open database", "open database", "1 0"),
    ("odbl", "open data commons", "open data commons open database", "1 0"),
    ("postgresql", "postgresql", PRODUCT.format("postgresql"), ""),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?", ""),
    ("sspl", "server side public", "server side public", "1"),
    ("bsl", "business source", "business source", "1 0|1 1"),
    ("cc0", "cc0", "cc0", "1 0"),
    ("cc-by", "cc by", "cc by", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "cc by", "cc by sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "cc by", "cc by nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "cc by", "cc by nc", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by", "creative commons attribution", "creative commons attribution", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "creative commons attribution", "creative commons attribution share ?alike", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "creative commons attribution", "creative commons attribution non ?commercial", "1 0|2 0|2 5|3 0|4 0"),
]

# Short identifiers, as they follow "SPDX-License-Identifier:", and their labels.  A
# version may follow.
IDENTIFIERS = {
    "0BSD": "0bsd", "AFL": "afl", "AGPL": "agpl", "APSL": "apsl", "Apache": "apache", "Artistic": "artistic", "BSD-2-Clause": "bsd-2-clause",
    "BSD-3-Clause": "bsd-3-clause", "BSD-4-Clause": "bsd-4-clause", "BSL": "boost", "BUSL": "bsl", "Beerware": "beerware", "BlueOak": "blueoak",
    "CC-BY": "cc-by", "CC-BY-NC": "cc-by-nc", "CC-BY-NC-ND": "cc-by-nc-nd", "CC-BY-NC-SA": "cc-by-nc-sa", "CC-BY-ND": "cc-by-nd",
    "CC-BY-SA": "cc-by-sa", "CC0": "cc0", "CDDL": "cddl", "CECILL": "cecill", "CPL": "cpl", "ECL": "ecl", "EPL": "epl", "EUPL": "eupl",
    "Elastic": "elastic", "GFDL": "gfdl", "GPL": "gpl", "HPND": "hpnd", "ISC": "isc", "JSON": "json", "LGPL": "lgpl", "LPPL": "lppl", "MIT": "mit",
    "MIT-0": "mit", "MPL": "mpl", "MS-PL": "ms-pl", "MS-RL": "ms-rl", "MulanPSL": "mulan", "NCSA": "ncsa", "ODC-By": "odc-by", "ODbL": "odbl",
    "OFL": "ofl", "OSL": "osl", "OpenSSL": "openssl", "PDDL": "pddl", "PHP": "php", "PSF": "python", "PostgreSQL": "postgresql", "Python": "python",
    "QPL": "qpl", "Ruby": "ruby", "SSPL": "sspl", "UPL": "upl", "Unlicense": "unlicense", "Vim": "vim", "W3C": "w3c", "WTFPL": "wtfpl", "X11": "x11",
    "ZPL": "zpl", "Zlib": "zlib",
}

# Phrasings, the surest first: a score, what each such statement contains, and the
# words around name and version.  A version may be written onto the name, as in GPLv3.
VERSION = "(?: license)?(?: version| v)? ?v?(?:{version})(?: or(?: any)? later(?: version)?| only)?"
GRANT = "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?"
PHRASINGS = [
    (1.0, " spdx ", "spdx license identifier (?:{name})(?: ?v?(?:{version}))?(?: or later| only)?"),
    (0.95, " under ", GRANT + "(?:{name})" + VERSION),
    (0.9, " under ", GRANT + "(?:{name})(?: license)?"),
    (0.8, " ", "(?:{name})" + VERSION),
    (0.7, " license", "(?:{name}) licensed?"),
    (0.6, " licen", "(?:licen[cs]e|licensed) (?:is |as )?(?:{name})"),
]

# Sentences of the licences themselves, which often stand in a file without a name:
# label, words that each match contains, pattern.  Where licences share a sentence,
# what follows it tells them apart, up to where the next licence starts; their rules
# match the same words, so that the first one that fits counts.
WORDING, SURE = 0.97, 1.0
LATER = "(?=(?: (?!redistribution and use )[^ ]++){0,300}? "
ANYONE = "permission is hereby granted free of charge"
FORMS = "redistribution and use in source and binary forms"
SENTENCES = [
    ("boost", ANYONE, ANYONE + " to any person or organization obtaining a copy of the software"),
    ("ofl", ANYONE, ANYONE + " to any person obtaining a copy of the font software"),
    ("ncsa", ANYONE, ANYONE + " to any person obtaining a copy of this software and associated documentation files(?= the software to deal with )"),
    ("mit", ANYONE, ANYONE + " to any person obtaining a copy of (?:this|the) software(?: and associated documentation(?: files)?)?"),
    ("mit", ANYONE, ANYONE + "(?! to any(?:one| person or organization| person obtaining a copy of) )"),
    ("mit", "the above copyright notice and this permission notice", "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("openssl", FORMS, FORMS + LATER + "openssl (?:toolkit|project) )"),
    ("apache", FORMS, FORMS + LATER + "products derived from this software may not be called apache )"),
    ("bsd-4-clause", FORMS, FORMS + LATER + "all advertising materials mentioning features or use of this software )"),
    ("bsd-2-clause", FORMS, FORMS + LATER + "materials provided with the distribution this software is provided )"),
    ("bsd-3-clause", FORMS, FORMS + LATER + "endorse or promote products derived from this software )"),
    ("bsd", FORMS, FORMS),
    ("0bsd", "for any purpose with or without fee is hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?= the software is provided )"),
    ("isc", "for any purpose with or without fee is hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "without fee and without a written agreement is hereby granted", "for any purpose without fee and without a written agreement is hereby granted"),
    ("apache", "unless required by applicable law or agreed to in writing", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache", "grants to you a perpetual worldwide", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("gpl", "general public license does not permit", "general public license does not permit incorporating your program into proprietary programs"),
    ("gpl", "the licenses for most software", "the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change (?:it|the works)(?! by contrast (?:the gnu|our) general public licenses )"),
    ("lgpl", "the licenses for most software", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public licenses"),
    ("agpl", "the licenses for most software", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works by contrast our general public licenses"),
    ("agpl", "interacting with it remotely through a computer network", "all users interacting with it remotely through a computer network"),
    ("gfdl", "functional and useful document free", "make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("mpl", "this source code form is subject to the terms", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "incompatible with secondary licenses", "this source code form is incompatible with secondary licenses"),
    ("artistic", "under which a package may be copied", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic", "under which a given free software package may be copied", "the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("zlib", "permission is granted to anyone to use this software", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "the origin of this software must not be misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck you want to", "you just do what the fuck you want to"),
    ("python", "psf hereby grants licensee", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("ofl", "neither the font software", "neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("cc0", "copyright and related or neighboring rights to", "waived all copyright and related or neighboring rights to"),
    ("sspl", "functionality of the program or a modified version available to third parties as a service", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("proprietary", "proprietary and confidential", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary", "confidential and proprietary(?: information| property)?"),
    ("proprietary", "unauthorized copying of this file", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "no part of this", "no part of this (?:software|program|source code|file|document|publication) may be (?:copied|reproduced|used)"),
    ("proprietary", "without the prior written", "may not be (?:copied|reproduced|disclosed|distributed|used)(?: [^ ]+){0,12}? without the prior written (?:permission|consent)"),
    ("gpl", "either version", "gnu general public license as published by the free software foundation either version"),
    ("lgpl", "either version", "(?:lesser|library) general public license as published by the free software foundation either version"),
    ("agpl", "either version", "affero general public license as published by the free software foundation either version"),
    ("apache", "you may not use this file except", "apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("epl", "made available under the terms of the eclipse", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "subject to the terms of the common development", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("mpl", "are subject to the mozilla public license", "the contents of this file are subject to the mozilla public license"),
    ("ms-pl", "governs use of the accompanying software", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("json", "used for good not evil", "the software shall be used for good not evil"),
    ("beerware", "buy me a beer in return", "you can buy me a beer in return"),
    ("vim", "vim is charityware", "vim is charityware"),
    ("lppl", "under the conditions of the latex project", "may be distributed and or modified under the conditions of the latex project public license"),
    ("php", "includes php software", "this product includes php software freely available from"),
    ("x11", "the name of the x consortium shall not be used", "the name of the x consortium shall not be used in advertising"),
    ("bsl", "make non production use of the licensed work", "create derivative works redistribute and make non production use of the licensed work"),
]

OTHERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules() -> list[tuple[str, str, str, str, float]]:
    """Label, keyword, cue, pattern and score of every rule, by falling priority.

    Whatever the pattern matches contains both the keyword and the cue.
    """
    made = [(label, f" {keyword} ", " ", f" {text}(?= )", WORDING) for label, keyword, text in SENTENCES]
    for name, label in IDENTIFIERS.items():
        words = name.lower().replace("-", " ")
        made.append((label, " spdx ", f" {words}", f" spdx license identifier {words}(?: v?[0-9]+)*(?: only| or later)?(?= )", SURE))
    for score, cue, phrasing in PHRASINGS:
        for label, keyword, name, versions in LICENSES:
            if "{version}" in phrasing and not versions and score != 1.0:
                continue
            text = phrasing.format(name=name, version=versions or "1 0")
            made.append((label, f" {keyword}" if versions else f" {keyword} ", cue, f" {text}(?= )", score))
    return sorted(made, key=lambda rule: -rule[-1])


def hints() -> str:
    """A pattern that every text matches in which a rule or phrase can be found."""
    words = {keyword for _, keyword, *_ in rules()} | {f" {words} " for words in PHRASES}
    return "(?i) (?:" + "|".join(sorted(w[1:] for w in words)) + ")"


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, places and detections.

    Words are runs of digits, letters and all characters beyond ASCII; A-Z count
    as a-z; a missing text has none.  places: each place of one of PHRASES, as
    (start, end, label), counted in words.  detections: what the rules found, as
    (start, end, priority, label, score), in order.  Of detections that overlap,
    one inside another goes, and so does the one of lower priority.  Repeated rows each
    get a row, and a text of any length is scanned whole.

    A rule is tried only if its keyword and its cue occur, and a text is looked at
    closely only if it has the keyword of some rule.
    """
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), OTHERS, " ")), F.lit(" "))
    texts = docs.select("doc_id", spaced.alias("_text"))
    hinted = F.col("_text").rlike(hints())
    texts = texts.select("doc_id", F.when(F.length("_text") > 2, _spaces(F.col("_text")) - 1).otherwise(0).cast("long").alias("n_words"),
                         F.when(hinted, F.translate("_text", CAPITALS, SMALL)).alias("_text"))
    label, keyword, cue, pattern, score = (list(x) for x in zip(*rules(), strict=True))
    table = F.arrays_zip(*(F.lit(x).alias(n) for x, n in ((label, "label"), (keyword, "keyword"), (cue, "cue"), (pattern, "pattern"), (score, "score"))))
    numbered = F.transform(table, lambda r, i: F.struct(i.alias("priority"), *(r[n].alias(n) for n in ("label", "keyword", "cue", "pattern", "score"))))
    tried = F.filter(numbered, lambda r: F.contains("_text", r["keyword"]) & F.contains("_text", r["cue"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(_places(r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["end"]).alias("back"), r["priority"].alias("priority"), r["label"].alias("label"), r["score"].alias("score")))))
    phrases = F.flatten(F.array(*(_phrase_places(words, label) for words, label in PHRASES.items())))
    seen = lambda x: F.when(F.col("_text").isNotNull(), x)
    return texts.select("doc_id", "n_words", seen(phrases).alias("places"), seen(_resolved(F.array_sort(found))).alias("detections"))


def labelled(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words; n_base, first_word, last_word and
    base_labels of the phrases; labels of phrases and rules; score, the surest
    statement's, 0 without any; n_statements."""
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    some = lambda c, of: F.coalesce(F.col(f"{c}.{of}"), F.array().cast("array<string>"))
    return scan(docs).select(
        "doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        joined(some("places", "label")).alias("base_labels"),
        joined(F.concat(some("places", "label"), some("detections", "label"))).alias("labels"),
        F.greatest(F.coalesce(F.array_max("detections.score"), F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"),
        F.coalesce(F.size("detections"), F.lit(0)).alias("n_statements"))


def _phrase_places(words: str, label: str) -> Column:
    return F.transform(_places(F.lit(f" {words}(?= )")), lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), F.lit(label).alias("label")))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def _places(pattern: Column) -> Column:
    """Where a pattern matches, in words: each match and what lies before it
    begin with a space for each of their words."""
    pairs = F.zip_with(F.split("_text", pattern), F.regexp_extract_all("_text", pattern, F.lit(0)),
                       lambda before, match: F.struct(_spaces(before).alias("gap"), _spaces(match).alias("n")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("out"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        return F.struct((begin + x["n"]).alias("at"), F.concat(state["out"], F.array(F.struct(
            begin.alias("start"), (begin + x["n"]).alias("end")))).alias("out"))

    return F.when(F.regexp_like("_text", pattern), F.aggregate(F.filter(pairs, lambda x: x["n"].isNotNull()), start, add, lambda s: s["out"])).otherwise(start["out"])


def _resolved(found: Column) -> Column:
    """Detections, sorted by start and falling end, without those overruled."""
    kind = "array<struct<start:bigint,end:bigint,priority:int,label:string,score:double>>"
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).alias("priority"), F.array().cast(kind).alias("out"))

    def add(state: Column, x: Column) -> Column:
        end = -x["back"]
        stays = (x["start"] >= state["end"]) | ((end > state["end"]) & (x["priority"] < state["priority"]))
        overruled = (x["start"] < state["end"]).cast("int")  # what it begins in is less sure
        before = F.slice(state["out"], F.lit(1), F.size(state["out"]) - overruled)
        more = F.struct(end.alias("end"), x["priority"].alias("priority"), F.concat(before, F.array(F.struct(
            x["start"].alias("start"), end.alias("end"), x["priority"].alias("priority"), x["label"].alias("label"), x["score"].alias("score")))).alias("out"))
        return F.when(stays, more).otherwise(state)

    return F.aggregate(found, start, add, lambda s: s["out"])
