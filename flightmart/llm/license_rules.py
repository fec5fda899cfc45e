"""Signatures of licences, as regular expressions over normalised words.

Text is matched in lower case with single spaces for everything between words,
so "Apache License, Version 2.0" reads ``apache license version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """Rules earlier in the list win. ``needs`` are words a text must contain
    before ``pattern`` is tried, so every match must contain them; ``gpl*`` is
    any word that begins with gpl. ``confidence`` is how sure a match is."""

    label: str
    pattern: str
    needs: frozenset[str]
    confidence: float


# Sentences that occur in one licence's text or notice only: label, words to
# look for first, pattern.
SENTENCES = [
    ("mit", "permission charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-0", "charge restriction", r"granted free of charge to any person .{0,400}without restriction .{0,200}furnished to do so the software is provided"),
    ("isc", "permission fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-2-clause", "redistributions binary", r"redistributions in binary form must reproduce the above copyright notice .{0,200}provided with the distribution this software is provided"),
    ("bsd-3-clause", "endorse promote", r"neither the names? of .{1,120} may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising acknowledgement", r"all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("apache-2", "compliance licenses", r"you may not use this file except in compliance with the license .{0,120}apache org licenses license 2 0"),
    ("apache-2", "apache january", r"apache license version 2 0 january 2004"),
    ("gpl", "gnu redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "gnu redistribute", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "gnu affero", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2", "mozilla subject", r"subject to the terms of the mozilla public license v(?:ersion)? ?2 0"),
    ("epl-2", "eclipse available", r"made available under the terms of the eclipse public license v? ?2 0"),
    ("unlicense", "unencumbered domain", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck want", r"you just do what the fuck you want to"),
    ("zlib", "misrepresented origin", r"the origin of this software must not be misrepresented"),
    ("boost-1", "boost distributed", r"distributed under the boost software license version 1 0"),
    ("cc0", "affirmer waives", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("ofl-1.1", "font sil", r"this font software is licensed under the sil open font license version 1 1"),
    ("postgresql", "fee agreement", r"without fee and without a written agreement is hereby granted"),
    ("ms-pl", "governs accept", r"this license governs use of the accompanying software if you use the software you accept this license"),
    ("proprietary", "reserved rights", r"all rights reserved(?: worldwide)?"),
    ("proprietary", "confidential proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("public-domain", "public domain", r"(?:placed|released|dedicated) (?:in|into|to) the public domain"),
]

# Licences by name: label, a word to look for first, pattern of the name.
NAMES = [
    ("mit-0", "mit", r"mit (?:no attribution|0)"),
    ("mit", "mit", r"mit"),
    ("x11", "x11", r"x11"),
    ("isc", "isc", r"isc"),
    ("bsd-4-clause", "bsd", r"(?:4 clause bsd|bsd 4 clause|original bsd)"),
    ("bsd-3-clause", "bsd", r"(?:3 clause bsd|bsd 3 clause|new bsd|modified bsd)"),
    ("bsd-2-clause", "bsd", r"(?:2 clause bsd|bsd 2 clause|simplified bsd)"),
    ("bsd-0-clause", "0bsd", r"0bsd"),
    ("bsd", "bsd", r"bsd"),
    ("apache-2", "apache*", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache*", r"apache(?: software)?(?: license)?(?: version| v)? ?1 1"),
    ("apache", "apache", r"apache(?: software)?"),
    ("agpl-3", "agpl*", r"agpl ?(?:v|version )?3(?: 0)?(?: only| or later)?"),
    ("agpl-3", "affero", r"gnu affero general public(?: license)?(?: version| v)? ?3"),
    ("lgpl-2.1", "lgpl*", r"lgpl ?(?:v|version )?2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl*", r"lgpl ?(?:v|version )?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser", r"gnu lesser general public"),
    ("agpl", "agpl", r"agpl"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gpl-2", "gpl*", r"gpl ?(?:v|version )?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl*", r"gpl ?(?:v|version )?3(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gnu", r"gnu general public license(?: version| v)? ?2"),
    ("gpl-3", "gnu", r"gnu general public license(?: version| v)? ?3"),
    ("gpl", "gnu", r"gnu (?:general public|gpl)"),
    ("gpl", "gpl", r"gpl"),
    ("gfdl", "documentation", r"gnu free documentation"),
    ("mpl-1.1", "mozilla", r"mozilla public(?: license)?(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla", r"mozilla public(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mpl*", r"mpl(?: version| v)? ?1 1"),
    ("mpl-2", "mpl*", r"mpl(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public(?: license)?(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("cddl-1", "cddl", r"cddl(?: version| v)?(?: 1(?: 0)?)?"),
    ("eupl-1.2", "eupl", r"eupl(?: version| v)?(?: 1 2)?"),
    ("artistic-2", "artistic", r"artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic-1", "artistic", r"artistic"),
    ("boost-1", "boost", r"boost software"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2", "psf", r"psf(?: 2(?: 0)?)?"),
    ("python-2", "python", r"python software foundation"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ofl-1.1", "sil", r"sil open font"),
    ("odbl", "database", r"open database"),
    ("odc-by", "commons", r"open data commons attribution"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: \d 0)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: \d 0)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: \d 0)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: \d 0)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: \d 0)?"),
    ("cc-by", "cc", r"cc by(?: \d 0)?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    ("cc-by", "commons", r"creative commons attribution"),
]

# Full names, which declare a licence wherever they stand: label, a word to look for
# first, pattern.
TITLES = [
    ("agpl-3", "affero", r"gnu affero general public licen[sc]e(?: version| v) ?3(?: 0)?"),
    ("agpl", "affero", r"gnu affero general public licen[sc]e"),
    ("lgpl-2.1", "gnu", r"gnu (?:lesser|library) general public licen[sc]e(?: version| v) ?2 1"),
    ("lgpl-3", "gnu", r"gnu (?:lesser|library) general public licen[sc]e(?: version| v) ?3(?: 0)?"),
    ("lgpl", "gnu", r"gnu (?:lesser|library) general public licen[sc]e"),
    ("gpl-2", "gnu", r"gnu general public licen[sc]e(?: version| v) ?2(?: 0)?"),
    ("gpl-3", "gnu", r"gnu general public licen[sc]e(?: version| v) ?3(?: 0)?"),
    ("gpl", "gnu", r"gnu general public licen[sc]e"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? 2 0"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? 1 1"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: version| v)? 2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e(?: version| v)? 1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e(?: version| v)? 2(?: 0)?"),
    ("boost-1", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd \d 0"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa \d 0"),
    ("cc-by-nc", "cc", r"cc by nc \d 0"),
    ("cc-by-nd", "cc", r"cc by nd \d 0"),
    ("cc-by-sa", "cc", r"cc by sa \d 0"),
    ("cc-by", "cc", r"cc by \d 0"),
]

# Ways to declare a licence by its name, surest first: words to look for
# first, text before the name, text after it, confidence.
DECLARATIONS = [
    ("spdx", r"spdx license identifier ", r"(?: license)?", 0.99),
    ("", r"(?:licensed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of the )?(?:conditions of the )?", r"(?: licen[sc]e)?", 0.95),
    ("", r"under (?:the |an? )?(?:terms of the )?", r" licen[sc]e", 0.9),
    ("", r"licen[sc]e ", r"", 0.8),
    ("", r"", r" licen[sc]ed?", 0.7),
]
# Those that are surer than a full name on its own, and how sure that is.
SURE, TITLE_CONFIDENCE = 2, 0.93


def signature_rules() -> list[Rule]:
    """Every rule in order of priority: sentences, sure declarations of each
    name, full names, then the other declarations, so that a sure one beats a bare
    mention."""

    def declared(ways: list[tuple]) -> list[Rule]:
        return [
            Rule(label, before + name + after, frozenset([word, *needs.split()]), confidence)
            for needs, before, after, confidence in ways
            for label, word, name in NAMES
        ]

    sentences = [Rule(label, pattern, frozenset(needs.split()), 1.0) for label, needs, pattern in SENTENCES]
    titles = [Rule(label, pattern, frozenset([word]), TITLE_CONFIDENCE) for label, word, pattern in TITLES]
    return sentences + declared(DECLARATIONS[:SURE]) + titles + declared(DECLARATIONS[SURE:])
