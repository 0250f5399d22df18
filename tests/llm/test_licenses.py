"""License phrases against a plain search over words, and which detections win."""

from __future__ import annotations

import random
import re

from cnpjlake.llm import licenses

PIECES = ["under the MIT license", "Apache License, Version 2.0", "CC-BY-NC 4.0", "cc by", "nc", "license", "the", "é", "\n", "mit", "_", "(", "version 2", "Under"]


def plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(hits)


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "x" * 100_000] + [rng.choice([" ", ", ", ""]).join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(300)]
    rows = licenses.license_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert (r.n_words, sorted((p.start, p.label) for p in r.phrases or [])) == plain(texts[r.doc_id])


def test_detections(spark):
    cases = {
        "Released under the terms of the GNU General Public License, version 3.": ["gpl-3"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        "This is licensed under the MIT License. Fonts: SIL Open Font License.": ["mit", "ofl"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "Subject to the terms of the Mozilla Public License 2.0 license": ["mpl-2"],
        "The license of a driver; permit is submitted.": [],
        "Nothing to see": [],
        "This file is GPL v3": ["gpl-3"],
        "Code: AGPL. Data: MPL 2.0": ["agpl", "mpl-2"],
        "See the Unlicense": ["unlicense"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": ["boost"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
        "Neither the name of the Example Project nor the names of its contributors may be used to endorse or promote products": ["bsd-3"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ["isc"],
        "The origin of this software must not be misrepresented; you must not": ["zlib"],
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License": ["gpl-3"],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for r in licenses.license_statements(docs).collect():
        text, want = list(cases.items())[r.doc_id]
        assert sorted({d.label for d in r.detections or []}) == want, text
    assert len(licenses.signature_rules()) >= 200


def test_the_gate_lets_every_rule_through():
    gate = re.compile(licenses.gate())
    names = ["gpl v3", "lgpl 2 1", "agpl", "gnu affero general public license", "mpl 2 0", "epl 2 0", "gfdl", "fdl", "cddl", "eupl", "bsl 1 0", "unlicense", "wtfpl",
             "ofl 1 1", "ms pl", "odbl", "pddl", "apache 2 0", "cc0", "cc by nc", "mit license", "under the mit license"]
    for name in names:
        text = f" this file is {name} "
        matched = any(re.search(pattern, text) for _, _, pattern, _, _ in licenses.signature_rules())
        assert gate.search(text) or not matched, name


def test_sentences_hold_their_keywords():
    for label, sentence, keyword in licenses.SENTENCES:
        assert f" {keyword}" in f" {sentence}", label
