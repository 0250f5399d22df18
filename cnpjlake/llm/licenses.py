"""License statements in documents, by ordered signature rules.

Texts are compared as lower-case words joined by single spaces. A rule is a pattern over such words
with a label, a priority and keywords; it is tried only on texts that hold one of those, and no rule
on texts that hold nothing any rule needs. Where detections overlap, one that lies inside
another of equal or higher priority is dropped, so "mit license" inside "under the mit license" is
told once.

The rules are the names of ``LICENSES``, each written by hand, in every wording of ``WORDINGS``, and the
sentences by which the licenses' own texts and notices are known (``SENTENCES``). A few exact phrases (``PHRASES``) are counted besides, each with the word it starts at.

Everything is built-in functions on single rows: no shuffle and no Python in tasks.

Defined results: a null text has no words; texts without detections have empty labels and score 0;
extra columns play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjlake.llm.tables import read

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, pattern of the name, and its keywords, of which each spelling holds one. Narrower names come first.
LICENSES = (
    ("agpl-3", r"(?:gnu )?(?:affero general public license|agpl)(?: version| v)? ?3(?: 0)?", "affero|agpl"),
    ("agpl", r"(?:gnu )?(?:affero general public license|agpl)", "affero|agpl"),
    ("lgpl-2.1", r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?2 1", "lesser|lgpl"),
    ("lgpl-3", r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?3(?: 0)?", "lesser|lgpl"),
    ("lgpl", r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "lesser|library|lgpl"),
    ("gpl-2", r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?2(?: 0)?", "general public|gpl"),
    ("gpl-3", r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?3(?: 0)?", "general public|gpl"),
    ("gpl", r"(?:gnu general public license|gnu gpl|gpl)", "general public|gpl"),
    ("gfdl", r"(?:gnu )?(?:free documentation license|gfdl|fdl)", "documentation|gfdl|fdl"),
    ("apache-1.1", r"apache(?: software)?(?: license)?(?: version| v)? 1 1", "apache"),
    ("apache-2", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?", "apache"),
    ("apache", r"apache(?: software)? license", "apache"),
    ("mit-0", r"mit (?:0|no attribution)", "mit"),
    ("mit", r"(?:mit|expat|mit x11)(?: license)?", "mit|expat"),
    ("bsd-0", r"(?:0|zero) clause bsd", "bsd"),
    ("bsd-2", r"(?:(?:2|two) clause |simplified |freebsd )bsd|bsd 2 clause", "bsd"),
    ("bsd-3", r"(?:(?:3|three) clause |new |revised |modified )bsd|bsd 3 clause", "bsd"),
    ("bsd-4", r"(?:(?:4|four) clause |original |old )bsd|bsd 4 clause", "bsd"),
    ("bsd", r"bsd(?: style)?", "bsd"),
    ("isc", r"isc|internet systems consortium", "isc|internet systems"),
    ("mpl-1.1", r"(?:mozilla public license|mpl)(?: version| v)? ?1 1", "mozilla|mpl"),
    ("mpl-2", r"(?:mozilla public license|mpl)(?: version| v)? ?2(?: 0)?", "mozilla|mpl"),
    ("epl-1", r"(?:eclipse public license|epl)(?: version| v)? ?1(?: 0)?", "eclipse|epl"),
    ("epl-2", r"(?:eclipse public license|epl)(?: version| v)? ?2(?: 0)?", "eclipse|epl"),
    ("edl", r"eclipse distribution license", "eclipse"),
    ("cddl", r"common development and distribution license|cddl", "common development|cddl"),
    ("cpl", r"common public license", "common"),
    ("eupl", r"european union public licen[cs]e|eupl", "european|eupl"),
    ("artistic-2", r"artistic license 2(?: 0)?", "artistic"),
    ("artistic", r"artistic license", "artistic"),
    ("boost", r"boost software license|bsl 1 0", "boost|bsl"),
    ("zlib", r"zlib(?: libpng)?", "zlib"),
    ("libpng", r"libpng", "libpng"),
    ("unlicense", r"unlicense", "unlicense"),
    ("wtfpl", r"wtfpl|do what the fuck you want to public license", "wtfpl|do what"),
    ("ofl", r"sil open font license|ofl 1 1", "open font|ofl"),
    ("python", r"python software foundation license|psf license", "python|psf"),
    ("php", r"php license", "php"),
    ("ruby", r"ruby license", "ruby"),
    ("openssl", r"openssl license", "openssl"),
    ("postgresql", r"postgresql license", "postgresql"),
    ("ms-pl", r"microsoft public license|ms pl", "microsoft|ms pl"),
    ("ms-rl", r"microsoft reciprocal license|ms rl", "microsoft|ms rl"),
    ("odbl", r"open database license|odbl", "open database|odbl"),
    ("odc-by", r"open data commons attribution license|odc by", "open data|odc"),
    ("pddl", r"public domain dedication and license|pddl", "public domain|pddl"),
    ("cc0", r"cc0(?: 1 0)?|creative commons zero", "cc0|creative"),
    ("cc-by-nc-nd", r"(?:cc|creative commons) (?:by|attribution) (?:nc|noncommercial|non commercial) (?:nd|noderivs|noderivatives)", "cc|creative"),
    ("cc-by-nc-sa", r"(?:cc|creative commons) (?:by|attribution) (?:nc|noncommercial|non commercial) (?:sa|sharealike|share alike)", "cc|creative"),
    ("cc-by-nc", r"(?:cc|creative commons) (?:by|attribution) (?:nc|noncommercial|non commercial)", "cc|creative"),
    ("cc-by-nd", r"(?:cc|creative commons) (?:by|attribution) (?:nd|noderivs|noderivatives)", "cc|creative"),
    ("cc-by-sa", r"(?:cc|creative commons) (?:by|attribution) (?:sa|sharealike|share alike)", "cc|creative"),
    ("cc-by", r"(?:cc|creative commons) (?:by|attribution)", "cc|creative"),
)
# Label, sentence of the license's own text or notice, and its keywords.
SENTENCES = (
    ("mit", r"permission is hereby granted free of charge(?: to any person obtaining a copy of this software(?: and associated documentation files)?)?", "permission is hereby"),
    ("mit", r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software", "this permission notice"),
    ("boost", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software", "permission is hereby"),
    ("ofl", r"permission is hereby granted free of charge to any person obtaining a copy of the font software", "permission is hereby"),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?: provided that the above copyright notice and this permission notice appear in all copies)?", "permission to use"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", "permission to use"),
    ("bsd", r"redistribution and use in source and binary forms(?: with or without modification are permitted)?", "redistribution and use"),
    ("bsd", r"redistributions in binary form must reproduce the above copyright notice", "redistributions in"),
    ("bsd-3", r"neither the name of (?:[^ ]+ ){1,12}nor the names of (?:its|their|other|the) contributors may be used to endorse or promote products", "neither the name"),
    ("bsd-4", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", "advertising materials"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable", "this software is provided"),
    ("zlib", r"permission is granted to anyone to use this software for any purpose including commercial applications", "permission is granted"),
    ("zlib", r"the origin of this software must not be misrepresented", "origin of this"),
    ("apache-2", r"you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0", "except in compliance"),
    ("apache-2", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", "each contributor hereby"),
    ("gpl-2", r"redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2", "redistribute it"),
    ("gpl-3", r"redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3", "redistribute it"),
    ("lgpl-2.1", r"redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1", "redistribute it"),
    ("lgpl-3", r"redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3", "redistribute it"),
    ("agpl-3", r"redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3", "redistribute it"),
    ("gpl", r"the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change", "licenses for most"),
    ("gfdl", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", "permission is granted"),
    ("mpl-2", r"this source code form is subject to the terms of the mozilla public license v 2 0", "source code form"),
    ("mpl-1.1", r"the contents of this file are subject to the mozilla public license version 1 1", "contents of this"),
    ("cddl", r"the contents of this file are subject to the terms of the common development and distribution license", "contents of this"),
    ("epl-1", r"the accompanying program is provided under the terms of this eclipse public license", "accompanying program"),
    ("epl-2", r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v(?:ersion)?)? 2 0", "accompanying materials"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("unlicense", r"anyone is free to copy modify publish use compile sell or distribute this software", "anyone is free"),
    ("wtfpl", r"you just do what the fuck you want to", "you just do"),
    ("cc0", r"the person who associated a work with this deed has dedicated the work to the public domain", "who associated"),
    ("cc0", r"to the extent possible under law (?:[^ ]+ ){1,12}has waived all copyright and related or neighboring rights", "to the extent"),
    ("openssl", r"this product includes software developed by the openssl project for use in the openssl toolkit", "openssl"),
    ("php", r"this product includes php software freely available from", "includes php"),
)
# How a license is named in a text: words before and after the name, priority, and how sure it is.
WORDINGS = (
    (r"spdx license identifier (?:", r")(?: only| or later)?", 4, 1.0),
    (r"(?:licensed|released|distributed|available|published|provided) under(?: the)?(?: terms(?: and conditions)? of)?(?: the)? (?:", r")(?: licen[cs]e)?", 3, 0.95),
    (r"(?:under|subject to)(?: the)?(?: terms(?: and conditions)? of)?(?: the)? (?:", r") licen[cs]e", 2, 0.9),
    (r"licen[cs]e (?:is |are )?(?:", r")", 1, 0.7),
    (r"(?:", r") licen[cs]e(?: agreement)?", 1, 0.7),
    (r"(?:", r")", 0, 0.5),
)
# Each match of a wording with words around the name holds a word that begins like this.
_AROUND = ("under ", "license", "licence", "subject to ")


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """``(label, keyword, pattern, priority, certainty)`` in order of precedence."""
    own = [(label, keyword, f" (?:{sentence})(?= )", 599 - place, 0.95) for place, (label, sentence, keyword) in enumerate(SENTENCES)]
    return own + [(label, keyword, f" (?:{before}{name}{after})(?= )", 100 * priority - place, certainty)
            for before, after, priority, certainty in WORDINGS for place, (label, name, keyword) in enumerate(LICENSES)
            # The bare name counts only where it says itself that it is a license.
            if priority or ("license" in name and "(?: license)?" not in name)]


def gate() -> str:
    """A pattern that every text with a match of any rule or phrase holds.

    It is tried on every text, so the words are grouped by their first letter: most places fail at once.
    """
    bare = {word for _, keyword, _, priority, _ in signature_rules() if priority <= 0 for word in keyword.split("|")}
    by_letter: dict[str, list[str]] = {}
    for word in sorted({*_AROUND, *PHRASES, *bare, *[keyword for _, _, keyword in SENTENCES]}):
        by_letter.setdefault(word[0], []).append(word[1:])
    return f" (?:{'|'.join(f'{letter}(?:' + '|'.join(rest) + ')' for letter, rest in by_letter.items())})"


def normalized(text: str) -> Column:
    """The words of a text, each with a space before it, and a last space."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def _starts(words: Column, pattern: Column) -> Column:
    """The number of the word at which each match starts: the words before it."""
    pieces = F.split(words, pattern)
    found = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), _spaces)
    before = lambda i: (F.aggregate(F.slice(pieces, 1, i + 1), F.lit(0), lambda total, piece: total + _spaces(piece))
                        + F.aggregate(F.slice(found, 1, i), F.lit(0), lambda total, n: total + n))
    return F.when(F.size(found) > 0, F.transform(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.struct(
        before(i).alias("start"), (before(i) + F.get(found, i)).alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _detections(words: Column) -> Column:
    """All matches of the rules whose keyword the text holds.

    Keywords and patterns are literals, so a task compiles each of them once; matches are located only
    for the rules that the text is known to match.
    """
    by_keyword: dict[str, list[Column]] = {}
    for label, keyword, pattern, priority, certainty in signature_rules():
        rule = F.struct(F.lit(label).alias("label"), F.lit(pattern).alias("pattern"), F.lit(priority).alias("priority"), F.lit(certainty).alias("certainty"))
        by_keyword.setdefault(keyword, []).append(F.when(F.rlike(words, F.lit(pattern)), rule))
    holds = lambda keyword: reduce(Column.__or__, [F.contains(words, F.lit(word)) for word in keyword.split("|")])
    matched = F.flatten(F.array_compact(F.array(*[F.when(holds(keyword), F.array_compact(F.array(*rules))) for keyword, rules in by_keyword.items()])))
    return F.flatten(F.transform(matched, lambda r: F.transform(_starts(words, r["pattern"]), lambda m: F.struct(
        r["label"].alias("label"), r["priority"].alias("priority"), r["certainty"].alias("certainty"), m["start"].alias("start"), m["end"].alias("end")))))


def _inside(d: Column, other: Column) -> Column:
    covers = (other["start"] <= d["start"]) & (other["end"] >= d["end"])
    longer = other["end"] - other["start"] > d["end"] - d["start"]
    return covers & ((other["priority"] > d["priority"]) | (longer & (F.floor(other["priority"] / 100) == F.floor(d["priority"] / 100))))


def license_statements(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, phrases, detections`` for each row."""
    words = docs.select("doc_id", normalized("text").alias("words"))
    gated = F.rlike("words", F.lit(gate()))
    phrases = F.flatten(F.array(*[F.transform(_starts(F.col("words"), F.lit(f" {phrase}(?= )")), lambda m: F.struct(F.lit(label).alias("label"), m["start"].alias("start")))
                                  for phrase, label in PHRASES.items()]))
    # The list is computed once and then filtered against itself.
    detected = words.select("doc_id", (_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
                            F.when(gated, F.struct(phrases.alias("phrases"), _detections(F.col("words")).alias("all"))).alias("d"))
    kept = F.transform(F.array("d.all"), lambda all: F.filter(all, lambda x: ~F.exists(all, lambda other: _inside(x, other))))
    return detected.select("doc_id", "n_words", F.col("d.phrases").alias("phrases"), F.get(kept, F.lit(0)).alias("detections"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses each document names, and how surely."""
    rows = license_statements(read(spark, root, "documents"))
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    names = lambda found: F.coalesce(F.transform(found, lambda d: d["label"]), F.array().cast("array<string>"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.aggregate(F.coalesce(F.transform("detections", lambda d: d["certainty"].cast("double")), F.array().cast("array<double>")), F.lit(0.0), lambda a, b: F.greatest(a, b))
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size("phrases"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(names("phrases")).alias("base_labels"), listed(F.concat(names("phrases"), names("detections"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(sure).alias("score"))
