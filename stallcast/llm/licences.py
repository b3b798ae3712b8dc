"""Licences of documents, recognised by their texts and notices.

Texts are normalised (lower case, letters and digits only, single blanks), so
line breaks, punctuation and comment signs do not matter.  Two things count:

* known sentences of licence texts.  Only their fixed words are compared;
  owners' names and years may stand around or between them.
* notices: sentences such as "licensed under the terms of", followed by one or
  more names of licences with their versions.

Each gets an identifier, and ordered rules say which identifiers, in order,
prove which licence.  A rule uses up only the sentences that it matched, so
several licences in one text, or one licence twice, are all seen.

Only documents with a word that licences use leave the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus

_ISC_GRANT = (r"permission to use copy modify and(?: or)? distribute this software for any purpose with or"
              r" without fee is hereby granted")
# Known sentences by identifier, as patterns of normalised text.
SENTENCES = {
    "apache-copy": r"you may obtain a copy of the license at https? www apache org licenses license 2 0",
    "apache-as-is": r"software distributed under the license is distributed on an as is basis without"
                    r" warranties or conditions of any kind",
    "apache-1-names": r"the names? apache(?: \w+){1,8} must not be used to endorse or promote products",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software"
                 r" and associated documentation files the software to deal in the software without restriction",
    "mit-condition": r"the above copyright notice and this permission notice(?: including the next paragraph)?"
                     r" shall be included in all copies or substantial portions of the software",
    # Licences without conditions go straight on to the disclaimer.
    "mit-0-end": r"to whom the software is furnished to do so the software is provided as is",
    "0bsd-grant": _ISC_GRANT + " the software is provided as is",
    "isc-grant": _ISC_GRANT,
    "isc-condition": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-names": r"may(?: not)? be used to endorse or promote products derived from this software without",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial"
                  r" applications and to alter it and redistribute it freely",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy"
                   r" of the software and accompanying documentation covered by this license",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "cc0-waiver": r"waived all copyright and related or neighbou?ring rights to|creativecommons org publicdomain zero",
    "gpl-1-title": r"gnu general public license version 1 february 1989",
    "gpl-2-title": r"gnu general public license version 2 june 1991",
    "gpl-3-title": r"gnu general public license version 3 29 june 2007",
    "lgpl-2-title": r"gnu library general public license version 2 june 1991",
    "lgpl-2.1-title": r"gnu lesser general public license version 2 1 february 1999",
    "lgpl-3-title": r"gnu lesser general public license version 3 29 june 2007",
    "agpl-3-title": r"gnu affero general public license version 3 19 november 2007",
    "apache-title": r"apache license version 2 0 january 2004",
    "mpl-1.1-title": r"mozilla public license version 1 1 1 definitions",
    "mpl-2-title": r"mozilla public license version 2 0 1 definitions",
    "all-rights": r"all rights reserved",
}
# Licence and the sentences that prove it, in order; earlier rules go first.
TEXT_RULES = (
    ("MIT-0", ("mit-grant", "mit-0-end")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant", "isc-condition")),
    ("0BSD", ("0bsd-grant",)),
    ("Apache-1.1", ("bsd-grant", "apache-1-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("GPL-1.0-only", ("gpl-1-title",)),
    ("GPL-2.0-only", ("gpl-2-title",)),
    ("GPL-3.0-only", ("gpl-3-title",)),
    ("LGPL-2.0-only", ("lgpl-2-title",)),
    ("LGPL-2.1-only", ("lgpl-2.1-title",)),
    ("LGPL-3.0-only", ("lgpl-3-title",)),
    ("AGPL-3.0-only", ("agpl-3-title",)),
    ("Apache-2.0", ("apache-title",)),
    ("MPL-1.1", ("mpl-1.1-title",)),
    ("MPL-2.0", ("mpl-2-title",)),
)
GNU = ("GPL", "LGPL", "AGPL")

_CC = r"(?:cc|creative commons|creativecommons org licenses) (?:by|attribution)"
_NC, _SA = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv(?:ative)?s?(?: works)?)"
# Families of licences: name, pattern of what notices call it, versions.
# A notice without a version gives the family's name alone.
FAMILIES = (
    ("AGPL", r"(?:gnu )?(?:affero general public licen[cs]e|agpl)", "1.0 3.0"),
    ("LGPL", r"(?:gnu )?(?:(?:lesser|library)(?: or lesser)? general public licen[cs]e|lgpl)", "2.0 2.1 3.0"),
    ("GPL", r"(?:gnu )?(?:general public licen[cs]e|gpl)", "1.0 2.0 3.0"),
    ("Apache", r"apache(?: software)?(?: licen[cs]e|(?= v?\d))", "1.0 1.1 2.0"),
    ("MPL", r"mozilla public licen[cs]e|mpl", "1.0 1.1 2.0"),
    ("EPL", r"eclipse public licen[cs]e|epl", "1.0 2.0"),
    ("EUPL", r"european union public licen[cs]e|eupl", "1.0 1.1 1.2"),
    ("Artistic", r"artistic licen[cs]e|artistic(?= \d)", "1.0 2.0"),
    ("CC-BY-NC-SA", _CC + _NC + _SA, "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-ND", _CC + _NC + _ND, "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC", _CC + _NC, "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-SA", _CC + _SA, "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-ND", _CC + _ND, "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY", _CC, "1.0 2.0 2.5 3.0 4.0"),
    ("CC0-1.0", r"(?:creative commons )?cc ?0(?: 1 0)?|creative commons zero", ""),
    ("0BSD", r"0bsd|(?:bsd )?(?:0|zero) clause(?: bsd)?", ""),
    ("BSD-2-Clause", r"bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|free) ?bsd", ""),
    ("BSD-3-Clause", r"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd", ""),
    ("BSD-4-Clause", r"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd", ""),
    ("BSD", r"bsd", ""),
    ("MIT-0", r"mit 0|mit no attribution", ""),
    ("MIT", r"mit(?: x11)?|expat", ""),
    ("ISC", r"isc", ""),
    ("Unlicense", r"unlicense", ""),
    ("Zlib", r"zlib", ""),
    ("BSL-1.0", r"boost software licen[cs]e|bsl 1 0", ""),
)


def _notice_rules() -> Iterator[tuple[str, tuple[str, ...]]]:
    """A notice proves the licence that it names."""
    for family, _, versions in FAMILIES:
        ends = [f"-{v}{end}" for v in versions.split() for end in (("-only", "-or-later") if family in GNU else ("",))]
        for end in ["", *ends]:
            yield family + end, (f"{family}{end}-notice",)


# All rules by their first sentence.
RULES: dict[str, list[tuple[str, tuple[str, ...]]]] = {}
for _rule in (*TEXT_RULES, *_notice_rules()):
    RULES.setdefault(_rule[1][0], []).append(_rule)

_VERSION = r"(?:version |v ?)?(\d)(?: (\d)\b)?"
NAME = re.compile(
    rf"(?:{_VERSION} of the )?(?:" + "|".join(f"({words})" for _, words, _ in FAMILIES) + r")(?=\b|v?\d)"
    r"(?: licen[cs]e)?(?: (?:a?gpl|lgpl|mpl)(?= ?v?\d))?(?: as published by the free software foundation)?(?: either)?"
    rf"(?: ?{_VERSION}\b)?(?: of the licen[cs]e)?(?: only)?"
    r"( or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?)?")
_FILLER = r"(?:(?:the|terms|and|conditions|of|an?|either|both|this|under) )*"
_ANY = "|".join(words for _, words, _ in FAMILIES)
# What stands between two names in one notice.
NEXT = re.compile(rf"(?: licen[cs]es?)?(?: (?:international|unported|generic))? (?:and|or) {_FILLER}")
NOTICE = (r"(?:(?<!not )(?:(?:re|dual )?licen[cs]e[ds]|released|distributed|available|published|provided|covered"
          r"|shared|offered|modify it)(?: \w+){0,4}? under|subject to|bound by|spdx licen[cs]e identifier) "
          rf"{_FILLER}(?=(?:(?:version |v ?)?\d(?: \d)? of the )?(?:{_ANY})(?:\b|v?\d))"
          r"|(?=creativecommons org licenses by)")
FIND = re.compile(r"\b(?:" + "|".join(f"({words})" for words in SENTENCES.values()) + f"|({NOTICE}))")
# Every sentence and notice has one of these words.
MARKS = (r"(?i)licen[cs]|permission|permitted|rights\W+reserved|public\W*domain|neighbou?ring\W+rights"
         r"|subject\W+to|bound\W+by"
         r"|(?:released|distributed|available|published|provided|covered|shared|offered|modify\W+it)\W+(?:\w+\W+){0,4}?under\b")
NO_WORD = re.compile(r"[\W_]+")
OR_LATER = re.compile(r"(?<=\d)\+")


def _normal(text: str) -> str:
    return NO_WORD.sub(" ", OR_LATER.sub(" or later ", text).lower())


def _licence(name: re.Match) -> str:
    """The licence that a match of ``NAME`` stands for."""
    groups = name.groups()
    family, _, versions = FAMILIES[next(i for i, g in enumerate(groups[2:]) if g)]
    major, minor = groups[-3:-1] if groups[-3] else groups[:2]
    version = f"{major}.{minor or 0}"
    if version not in versions.split():
        return family
    if family in GNU:
        return f"{family}-{version}-{'or-later' if groups[-1] else 'only'}"
    return f"{family}-{version}"


def known_sentences(text: str) -> Iterator[str]:
    """Identifiers of the known sentences in text order; a notice's is the
    licence with ``-notice`` behind it."""
    text, at = _normal(text), 0
    names = list(SENTENCES)
    while found := FIND.search(text, at):
        at = max(found.end(), at + 1)
        if found.lastindex <= len(names):
            yield names[found.lastindex - 1]
            continue
        name = NAME.match(text, found.end())
        while name:
            yield f"{_licence(name)}-notice"
            at = name.end()
            more = NEXT.match(text, at)
            name = more and NAME.match(text, more.end())


def _places(names: list[str], needed: tuple[str, ...], begin: int, end: int) -> list[int]:
    """Where the needed sentences stand in order from ``begin`` on, or nothing."""
    places = [begin]
    for name in needed[1:]:
        at = next((i for i in range(places[-1] + 1, end) if names[i] == name), None)
        if at is None:
            return []
        places.append(at)
    return places


def match_rules(names: list[str]) -> list[str]:
    """Licences that the sentences prove, each once, in text order.

    A licence's sentences must come before its first sentence comes again,
    where another copy begins.  The text of a GNU licence names its relatives
    and shows a sample notice, so GNU notices behind its title are no
    statements.  Without any licence, reserved rights make a text proprietary.
    """
    ends, seen = [0] * len(names), {}
    for i in range(len(names) - 1, -1, -1):
        ends[i], seen[names[i]] = seen.get(names[i], len(names)), i
    found: dict[str, None] = {}
    used: set[int] = set()
    inside_gnu = False
    for i, name in enumerate(names):
        if i in used or inside_gnu and name.endswith("-notice") and name.split("-")[0] in GNU:
            continue
        for licence, needed in RULES.get(name, ()):
            if places := _places(names, needed, i, ends[i]):
                found[licence] = None
                used.update(places)
                break
        inside_gnu |= name.endswith("-title") and "gpl" in name
    return list(found) or ["proprietary"] * ("all-rights" in names)


def find_licences(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, licences, sentences) of the documents with a known
    licence: its names, each once, and the identifiers of all known sentences
    and notices in text order.

    NULL and empty texts have no licence; repeated rows are judged each by
    itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [list(known_sentences(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(match_rules, names), pa.list_(pa.string())),
                 pa.array(names, pa.list_(pa.string()))], ["doc_id", "licences", "sentences"])

    marked = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(MARKS))
    return map_arrow(marked, run, "doc_id long, licences array<string>, sentences array<string>").where(
        F.size("licences") > 0)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents that state one."""
    return find_licences(read_corpus(spark, folder, "documents"))
