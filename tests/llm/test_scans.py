import hashlib
import random
import re
import uuid

import numpy as np

from starlens.llm import licenses, secrets

from .helpers import ODD, documents

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def plain_phrases(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if tuple(words[i:i + len(p)]) == p]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(2)
    parts = ["MIT", "mit", "License", "license,", "Apache", "General", "public", "é", "K", "mİt", "\n", "licenses", "x-"]
    rows = ODD + [(100 + i, " ".join(draw.choice(parts) for _ in range(draw.randrange(40)))) for i in range(300)]
    rows += [(900, "mit license " * 3000)]
    found = licenses.labelled(documents(spark, rows)).collect()
    key = lambda x: repr(x)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=key) == sorted(
        ((r[0], *plain_phrases(r[1])) for r in rows), key=key)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert licenses.labelled(documents(spark, rows).limit(0)).count() == 0


def test_rules_resolve_overlaps(spark):
    texts = {1: "Licensed under CC BY-NC-SA 4.0.", 2: "Released under the MIT License.", 3: "SPDX-License-Identifier: MPL-2.0",
             4: "GNU Lesser General Public License version 2.1 or later", 5: "A driving license for Mozilla users."}
    found = {r.doc_id: r for r in licenses.scan(documents(spark, list(texts.items()))).collect()}
    labels = {i: [d.label for d in r.detections or []] for i, r in found.items()}
    assert labels == {1: ["cc-by-nc-sa"], 2: ["mit"], 3: ["mpl"], 4: ["lgpl"], 5: []}
    assert (found[1].detections[0].start, found[1].detections[0].end) == (0, 8)
    assert len(licenses.rules()) > 200


def labels_of(spark, texts):
    """The texts with the labels of what the rules find in them."""
    found = {r.doc_id: r.detections for r in licenses.scan(documents(spark, list(enumerate(texts)))).collect()}
    return {x: sorted({d.label for d in found[i] or []}) for i, x in enumerate(texts)}


def test_licences_named_without_the_word(spark):
    names = {
        "MIT": "mit", "Apache 2.0": "apache", "GNU GPL 3": "gpl", "GNU General Public 2.0": "gpl", "GNU LGPL 2.1": "lgpl",
        "Lesser General Public 3": "lgpl", "Library General Public 2": "lgpl", "AGPL 3.0": "agpl", "GNU Affero General Public 3": "agpl",
        "GNU Free Documentation 1.3": "gfdl", "2-clause BSD": "bsd-2-clause", "BSD 3-Clause": "bsd-3-clause", "original BSD": "bsd-4-clause",
        "BSD": "bsd", "MPL 2.0": "mpl", "Mozilla Public 1.1": "mpl", "Eclipse Public 2.0": "epl", "Common Public 1.0": "cpl", "CDDL 1.0": "cddl",
        "Common Development and Distribution 1.1": "cddl", "European Union Public 1.2": "eupl", "Artistic 2.0": "artistic", "ISC": "isc",
        "zlib/libpng": "zlib", "Boost Software 1.0": "boost", "Unlicense": "unlicense", "WTFPL 2": "wtfpl", "Python Software Foundation 2": "python",
        "SIL Open Font 1.1": "ofl", "Open Database 1.0": "odbl", "Open Data Commons Open Database 1.0": "odbl", "NCSA": "ncsa",
        "Server Side Public 1": "sspl", "Business Source 1.1": "bsl", "CC0 1.0": "cc0", "CC BY 4.0": "cc-by", "CC BY-SA 3.0": "cc-by-sa",
        "CC BY-ND 4.0": "cc-by-nd", "CC BY-NC 4.0": "cc-by-nc", "CC BY-NC-SA 4.0": "cc-by-nc-sa", "CC BY-NC-ND 4.0": "cc-by-nc-nd",
        "Creative Commons Attribution 4.0": "cc-by", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
    }
    wanted = {f"{grant} {name}.": [label] for name, label in names.items() for grant in ("Released under", "Distributed under the terms of the")}
    wanted |= {name: [label] for name, label in names.items() if name[-1].isdigit()}
    wanted |= {"Python licensed": ["python"], "Licensed under PostgreSQL": ["postgresql"], "OpenSSL licensed": ["openssl"]}
    assert labels_of(spark, list(wanted)) == wanted
    assert {label for label, *_ in licenses.LICENSES} - {x for found in wanted.values() for x in found} == set()


def test_every_identifier(spark):
    wanted = {f"// SPDX-License-Identifier: {name}{version}": [label] for name, label in licenses.IDENTIFIERS.items()
              for version in ("", "-2.0", "-1.3-only", "-3.0-or-later")}
    assert labels_of(spark, list(wanted)) == wanted


def test_headers_of_source_files(spark):
    """Made-up files with the headers that are usual."""
    wanted = {
        "Copyright 2020 The Authors. All rights reserved. Licensed under the Apache License, Version 2.0": ["apache"],
        "Copyright (c) 2020. All rights reserved.\nUse of this source code is governed by a BSD-style license": ["bsd"],
        "All rights reserved. This file is released under the MIT License.": ["mit"],
        "(c) 2019 The Authors, all rights reserved": [],
        "This software is proprietary and confidential. All rights reserved.": ["proprietary"],
        "Unauthorized copying of this file, via any medium, is strictly prohibited.": ["proprietary"],
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": ["gpl"],
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": ["lgpl"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": ["epl"],
        "The contents of this file are subject to the terms of the Common Development and Distribution License": ["cddl"],
        "The Software shall be used for Good, not Evil.": ["json"],
    }
    assert labels_of(spark, list(wanted)) == wanted


def test_other_names_and_attached_versions(spark):
    wanted = {
        "Licensed under the Expat license": ["mit"], "under ASL 2.0": ["apache"], "Released under ASLv2": ["apache"], "under the FreeBSD license": ["bsd-2-clause"],
        "Licensed under GPLv3": ["gpl"], "GPL v2 or later": ["gpl"], "GPL2": ["gpl"], "GNU GPLv3+": ["gpl"], "LGPLv2.1": ["lgpl"], "LGPLv2+": ["lgpl"], "AGPLv3": ["agpl"],
        "MPLv2.0": ["mpl"], "Released under Apache2": ["apache"], "Apache v2": ["apache"], "SPDX-License-Identifier: GPLv2": ["gpl"],
        "Restart apache2 on FreeBSD.": [], "ASL 2 is a course in sign language": [],
    }
    assert labels_of(spark, list(wanted)) == wanted


def test_wording_without_a_name(spark):
    """Openings and clauses of licences, as they stand in source files."""
    person = "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal\n# "
    forms = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:\n"
    kept = " * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other materials provided with the distribution.\n"
    endorse = " * 3. Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from this software.\n"
    adverts = " * 3. All advertising materials mentioning features or use of this software must display this notice.\n"
    end = " * THIS SOFTWARE IS PROVIDED BY THE OWNER \"AS IS\"."
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    wanted = {
        "Permission is hereby granted, free of charge": ["mit"], person + "in the Software without restriction": ["mit"], person + "with the Software without restriction": ["ncsa"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": ["ofl"],
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": ["boost"],
        forms: ["bsd"], forms + kept + end: ["bsd-2-clause"], forms + kept + endorse + end: ["bsd-3-clause"], forms + kept + adverts + endorse + end: ["bsd-4-clause"],
        fee + ", provided that the above copyright notice appears": ["isc"], fee + ".\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"": ["0bsd"],
        forms + kept + end + "\n" + forms + kept + endorse + end: ["bsd-2-clause", "bsd-3-clause"], forms + "and so on " * 5000: ["bsd"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "The redistribution of wealth is hereby discussed.": [],
    }
    assert labels_of(spark, list(wanted)) == wanted


def test_each_rule_holds_its_keyword():
    for label, keyword, text in licenses.SENTENCES:
        assert re.search(f"(^| ){keyword}( |[(]|$)", text), label


def test_programs_are_no_licences(spark):
    texts = ["It needs Python 3 or later.", "Also available under PostgreSQL and Python 2.", "Apache 2.4 serves the pages.", "Wir fahren mit dem Zug."]
    assert not any(labels_of(spark, texts).values())


def plain_forms(text):
    found = []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(x for *_, x in sorted(found))


def made_up_secret(draw, n=24):
    return "".join(draw.choice(secrets.ALPHABET[:62]) for _ in range(n))


def made_up_word(draw):
    return "".join(draw.choice(["get", "user", "Name", "count", "list", "Item", "value", "set", "index"]) for _ in range(5))


def test_secrets_in_usual_forms(spark):
    """All secrets are made up."""
    draw = random.Random(4)
    parts = ["secret: ", "token=", 'API_KEY" = "', "Passwd:", "abcdefgh", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", " ", "é", "\n", "ſecret=", "x."]
    rows = ODD + [(100 + i, "".join(draw.choice(parts) for _ in range(draw.randrange(25)))) for i in range(400)]
    docs = documents(spark, rows)
    found = secrets.scan(docs, secrets.train_on(docs)).collect()
    digest = lambda t: hashlib.sha256(plain_forms(t).encode()).hexdigest()
    assert sorted((repr(r.doc_id), r.base_sha256) for r in found) == sorted((repr(r[0]), digest(r[1])) for r in rows)
    for r in found:
        assert r.n_assign + r.n_access + r.n_hex + r.n_random == len(list(filter(None, r.spans.split(","))))
    assert secrets.scan(docs.limit(0), secrets.train_on(docs.limit(0))).count() == 0


def test_models_tell_held_out_strings_apart(spark):
    """Trained on made-up secrets and identifiers, tried on others."""
    draw = random.Random(6)
    sample = [(made_up_secret(draw), True) for _ in range(500)] + [(made_up_word(draw), False) for _ in range(500)] + [(None, True), ("", None), ("é", False)]
    ratios = secrets.train(spark.createDataFrame(sample, "string string, random boolean"))
    right = [secrets.randomness(made_up_secret(draw), ratios) > secrets.THRESHOLD for _ in range(500)]
    right += [secrets.randomness(made_up_word(draw), ratios) <= secrets.THRESHOLD for _ in range(500)]
    assert np.mean(right) > 0.99
    key = made_up_secret(draw, 30)
    found = secrets.scan(documents(spark, [(1, f"the {made_up_word(draw)} is {key} here")]), ratios).first()
    assert found.spans.startswith("random:") and found.n_random == 1


def test_secrets_without_a_usual_form(spark):
    """Made-up keys in texts, among strings that are as long: models trained on the same
    texts find the keys and little else."""
    draw = random.Random(8)
    other = ["Wizard", "jump", "Zebra", "orbit", "Quill", "marble", "Ferry", "cotton"]
    plain = [lambda: str(uuid.UUID(int=draw.getrandbits(128))), lambda: "-" * draw.randint(16, 60), lambda: "=" * 20, lambda: f"{draw.getrandbits(60):020}",
             lambda: "20%02d-01-01T000000Z" % draw.randrange(99), lambda: "".join(w.capitalize() for w in draw.choices(other, k=4)),
             lambda: "_".join(draw.choices(other, k=4)).lower(), lambda: "/" + "/".join(draw.choices(other, k=4)), lambda: "sha1-" + f"{draw.getrandbits(96):024x}"]
    rows, keys = [], {}
    for i in range(1200):
        words = [draw.choice(["see", "the", "file", "und", "dann"]) for _ in range(20)] + [draw.choice(plain)()]
        if i % 3 == 0:
            keys[i] = made_up_secret(draw, draw.randint(20, 48))
            words.append(keys[i])
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
    docs = documents(spark, rows)
    found = {r.doc_id: r.spans for r in secrets.scan(docs, secrets.train_on(docs)).collect()}
    texts = dict(rows)
    hit = [i for i, key in keys.items() if f"random:{texts[i].index(key)}:{texts[i].index(key) + len(key)}" in found[i].split(",")]
    wrong = sum(len(list(filter(None, spans.split(",")))) for spans in found.values()) - len(hit)
    assert len(hit) / len(keys) > 0.98 and wrong / len(hit) < 0.02
