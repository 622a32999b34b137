"""Licence recognition by sentences.

A text is cut into sentences, which are normalised to small letters, digits and single
spaces.  Known licence sentences have identifiers: wordings of licence texts, notices and
titles that name a licence, SPDX lines, and statements of a version.  A rule is an ordered
list of identifiers; a licence is found where all sentences of its rule follow each other
before another licence text begins.  Everything is one pass of column expressions, without
a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wordings that occur in sentences of licence texts, with the sentence's identifier.
SENTENCES = {
    "you may not use this file except in compliance with the license": "apache-comply",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-as-is",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies": "mit-notice",
    "the software is provided as is without warranty of any kind": "mit-as-is",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-grant",
    "redistributions of source code must retain the above copyright notice": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display": "bsd-advertising",
    "neither the name of": "bsd-endorse",
    "may not be used to endorse or promote products derived from this software": "bsd-endorse",
    "as is and any express or implied warranties": "bsd-as-is",
    "distribute this software for any purpose with or without fee is hereby granted provided that": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation": "boost-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely": "zlib-grant",
}
#: The same for wordings that end their sentence.
LAST_WORDS = {"distribute this software for any purpose with or without fee is hereby granted": "0bsd-grant"}


class Rule(NamedTuple):
    """A licence, the sentences that must follow each other, and one that makes it another licence."""

    licence: str
    sentences: tuple[str, ...]
    unless: str = ""


RULES = (
    Rule("Apache-2.0", ("apache-comply", "apache-as-is")),
    Rule("MIT", ("mit-grant", "mit-notice", "mit-as-is")),
    Rule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"), unless="bsd-endorse"),
    Rule("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is"), unless="bsd-advertising"),
    Rule("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse", "bsd-as-is")),
    Rule("ISC", ("isc-grant",)),
    Rule("0BSD", ("0bsd-grant",)),
    Rule("Unlicense", ("unlicense-grant",)),
    Rule("BSL-1.0", ("boost-grant",)),
    Rule("Zlib", ("zlib-grant",)),
)

#: Names of licences in normalised sentences, as regular expressions.
NAMES = {
    "MIT": r"(?:mit|expat)(?: licen[sc]e)?",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?",
    "ISC": r"isc licen[sc]e",
    "Unlicense": r"unlicen[sc]e",
    "Zlib": r"zlib licen[sc]e",
}
#: Names of licences that have versions.
VERSIONED = {
    "Apache": r"apache(?: software)?(?: licen[sc]e|(?= (?:version |v ?)?2\b))",
    "GPL": r"(?:gnu )?(?:gpl|general public licen[sc]e)(?: gpl)?",
    "LGPL": r"(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[sc]e)(?: lgpl)?",
    "AGPL": r"(?:gnu )?(?:agpl|affero general public licen[sc]e)(?: agpl)?",
    "GFDL": r"(?:gnu )?(?:g?fdl|free documentation licen[sc]e)",
    "MPL": r"(?:mpl|mozilla public licen[sc]e)(?: mpl)?",
    "EPL": r"(?:epl|eclipse public licen[sc]e)(?: epl)?",
    "BSL": r"boost software licen[sc]e",
    "CC0": r"(?:cc0|creative commons zero)",
    "Artistic": r"artistic licen[sc]e",
    "CC-BY": r"(?:cc by|(?:creative commons )?attribution)(?! n| sa| share)",
    "CC-BY-SA": r"(?:cc by sa|(?:creative commons )?attribution share ?alike)",
    "CC-BY-ND": r"(?:cc by nd|(?:creative commons )?attribution no ?deriv(?:ative)?s)",
    "CC-BY-NC": r"(?:cc by nc|(?:creative commons )?attribution non ?commercial)(?! n| sa| share)",
    "CC-BY-NC-SA": r"(?:cc by nc sa|(?:creative commons )?attribution non ?commercial share ?alike)",
    "CC-BY-NC-ND": r"(?:cc by nc nd|(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s)",
}
#: Their version where none is stated, for those of which the first is usually meant.
FIRST_VERSION = ("BSL", "CC0", "Artistic")

#: A version after a name, as two groups of one digit.
VERSION = r"(?:(?: version| v)? ?v?(\d)(?!\d)(?: (\d)(?!\d))?)?"
#: The licence text's own version on a line below its title, or that chosen in a notice.
STATED = r"(?:^|\beither )version (\d)(?!\d)(?: (\d)(?!\d))?"
VERSION_END = r"-\d+(?:\.\d+)*$"
#: What stands before the name in a notice; another name can stand between.
NAMED_AFTER = (
    r"\b(?:(?:licen[sc]ed|released|distributed|available|published|provided|covered|dedicated|use) (?:under|to|by)|subject to"
    r"|(?:copy|modify|redistribute) (?:\w+ ){1,3}under) (?:either (?:of )?)?(?:the |an? )?(?:terms (?:and conditions )?of )?(?:either (?:of )?)?"
    r"(?:(?:\w+ ){1,8}(?:and|or) )?(?:the |an? )?"
)
#: Common words alone, and the rest of a name that began on the line before, are no titles.
NO_TITLE = r"(?!(?:the )?(?:mit|expat|attribution)$|(?:general|lesser|library|affero|public) )"
#: What can follow the name in a title: its date, an address, the copyright.
TITLE_END = r"(?: universal| (?:\w+ )?international| unported)?(?: public)?(?: licen[sc]e)?(?: (?:\d\d? )?[a-z]+ \d{4})?(?: (?:https?|copyright) .*)?"
#: A licence expression in a source file.
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)"

#: A sentence ends at a line that is blank, or at a punctuation mark before white space.
SENTENCE_END = r"(?<=[.!?:;])(?<! [vV]\.)(?<!-Identifier:)\s+|\n\s*\n"
#: Cheap test that a text has any word of licence sentences.
HINT = r"(?i)licen[sc]e|public domain|\bCC0|\b[AL]?GPL|permission|redistribut|free software|warrant|neither the name"


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _number(sentence: Column, pattern: str) -> Column:
    """The version that the pattern's two groups hold, as in 2.1; empty if there is none."""
    first, second = (F.regexp_extract(sentence, pattern, group) for group in (1, 2))
    return F.when(first == "", "").otherwise(F.concat(first, F.lit("."), F.when(second == "", "0").otherwise(second)))


def _named(sentence: Column) -> list[Column]:
    """An identifier "named X" for every licence X that a notice or title names."""
    found = []
    for licence, name in (NAMES | VERSIONED).items():
        whole = name + (VERSION if licence in VERSIONED else "")
        title = rf"^{NO_TITLE}(?:the )?{whole}{TITLE_END}$"
        notice = rf"{NAMED_AFTER}{whole}\b(?! instead)"
        version = F.lit("")
        if licence in VERSIONED:
            number = F.when(sentence.rlike(notice), _number(sentence, notice)).otherwise(_number(sentence, title))
            unknown = "-1.0" if licence in FIRST_VERSION else ""
            version = F.when(number == "", unknown).otherwise(F.concat(F.lit("-"), number))
        found.append(F.when(sentence.rlike(rf"{notice}|{title}"), F.concat(F.lit(f"named {licence}"), version)))
    return found


def spdx_ids(text: Column) -> Column:
    """An identifier "named X" for every licence X in SPDX lines, without exceptions and without "only" or "or later"."""
    lines = F.transform(F.regexp_extract_all(text, F.lit(SPDX)), lambda x: F.regexp_replace(x, r"(?i)\s+WITH\s+[\w.-]+", ""))
    parts = F.flatten(F.transform(lines, lambda x: F.split(x, r"(?i)\s+(?:AND|OR)\s+")))
    names = F.transform(parts, lambda x: F.regexp_replace(F.regexp_extract(x, r"[\w.+-]*\w\+?", 0), r"(?i)(?:-only|-or-later|\+)$", ""))
    return F.transform(F.filter(names, lambda x: x != ""), lambda x: F.concat(F.lit("named "), x))


def sentence_ids(sentence: Column, wordings: dict[str, str]) -> Column:
    """All identifiers of a normalised sentence: wordings, named licences, and the version it states."""
    known = [F.when(sentence.contains(wording), F.lit(name)) for wording, name in wordings.items()]
    known += [F.when(sentence.endswith(wording), F.lit(name)) for wording, name in LAST_WORDS.items()]
    version = F.when(sentence.rlike(STATED), F.concat(F.lit("version "), _number(sentence, STATED)))
    return F.array_distinct(F.array_compact(F.array(*known, *_named(sentence), version)))


def follows(ids: Column, rule: Rule, beginnings: set[str]) -> Column:
    """Whether the sentences of a rule follow each other in ``ids``.

    Other sentences can stand between, but none that begins a licence text.
    """
    needed, count = F.array(*map(F.lit, rule.sentences)), len(rule.sentences)

    def step(met: Column, x: Column) -> Column:
        again = F.when(x == rule.sentences[0], 1).when(x.isin(*beginnings, rule.unless), 0).otherwise(met)
        return F.when(met == count, met).when(x == F.get(needed, met), met + 1).otherwise(again)

    return F.aggregate(ids, F.lit(0), step) == count


def licence_named(ids: Column) -> Column:
    """The licences of all identifiers "named X", with the version that the next sentence states."""

    def licence(x: Column, i: Column) -> Column:
        following = F.get(ids, i + 1)
        stated = x.isin(*[f"named {name}" for name in VERSIONED]) & F.coalesce(following.startswith("version "), F.lit(False))
        name = F.regexp_replace(x, "^named ", "")
        return F.when(x.startswith("named "), F.when(stated, F.concat(name, F.lit("-"), F.regexp_replace(following, "^version ", ""))).otherwise(name))

    return F.array_compact(F.transform(ids, licence))


def scan(docs: DataFrame, wordings: dict[str, str] = SENTENCES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``sentence_ids`` in order of the text, and ``licenses`` (sorted, distinct).

    A licence named without a version is listed so only where no version of it is found.
    NULL and empty texts have empty lists; repeated rows are scanned each.
    """
    none = F.array().cast("array<string>")
    hinted = F.when(F.col("text").rlike(HINT), F.filter(F.split("text", SENTENCE_END), lambda s: s.rlike(HINT + "|notice|provided|advertising|endorse")))

    def ids(piece: Column) -> Column:
        return F.concat(spdx_ids(piece), sentence_ids(normalised(piece), wordings))

    # A short notice or title often has a line of its own without an end; lines count where the whole sentence is unknown.
    whole = F.transform(F.coalesce(hinted, none), lambda s: F.struct(s.alias("text"), ids(s).alias("ids")))
    lines = F.transform(whole, lambda s: F.when((F.size(s["ids"]) > 0) | ~s["text"].contains("\n"), s["ids"]).otherwise(F.flatten(F.transform(F.split(s["text"], "\n"), ids))))
    found = docs.select("doc_id", F.flatten(lines).alias("sentence_ids"))
    beginnings = {rule.sentences[0] for rule in rules}
    hits = [F.when(follows(F.col("sentence_ids"), rule, beginnings), F.lit(rule.licence)) for rule in rules]
    licences = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*hits)), licence_named(F.col("sentence_ids")))))
    found = found.withColumn("known", F.when(F.size("sentence_ids") > 0, licences).otherwise(none))
    versioned = F.transform(F.filter("known", lambda x: x.rlike(VERSION_END)), lambda x: F.regexp_replace(x, VERSION_END, ""))
    return found.select("doc_id", "sentence_ids", F.array_except("known", versioned).alias("licenses"))
