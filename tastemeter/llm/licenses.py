"""Recognise licences by their sentences.

A text is reduced to lower-case words, so comment signs, wrapped lines, quotes and
brackets do not matter.  Three things then show a licence: sentences of its full
text, in the order that its rule needs; a notice such as "distributed under the
terms of" followed by its name; and an SPDX tag.  All steps are column expressions
within the row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is " \
       "hereby granted"
_MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software and " \
       "associated documentation files the software to deal in the software without restriction including " \
       "without limitation the rights to use copy modify merge publish distribute sublicense and or sell " \
       "copies of the software and to permit persons to whom the software is furnished to do so"

#: Sentences of full licence texts by identifier: regular expressions on plain words.
SENTENCES = {
    "mit-grant": f"{_MIT} subject to the following conditions",
    "mit-notice-kept": "the above copyright notice and this permission notice shall be included in all copies or "
                       "substantial portions of the software",
    "mit0-grant": f"{_MIT} the software is provided as is",
    "isc-grant": f"{_ISC} provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": f"{_ISC} the software is provided as is",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorse": r"(?:neither the names? of|the names? of) (?:\S+ ){1,40}?(?:may|must) (?:not )?be used to endorse or "
                   "promote products",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-waiver": "waived all copyright and related or neighboring rights to",
    "apache2-title": "apache license version 2 0 january 2004",
    "apache2-grant": "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
                     "irrevocable copyright license",
    "gpl1-title": "gnu general public license version 1 february 1989",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl2-title": "gnu library general public license version 2 june 1991",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "gfdl11-title": "gnu free documentation license version 1 1 march 2000",
    "gfdl12-title": "gnu free documentation license version 1 2 november 2002",
    "gfdl13-title": "gnu free documentation license version 1 3 3 november 2008",
    "artistic1-intent": "the intent of this document is to state the conditions under which a package may be copied",
    "artistic2-terms": "this license establishes the terms under which a given free software package may be copied",
    "mpl11-title": "mozilla public license version 1 1 1 definitions",
    "mpl2-title": "mozilla public license version 2 0 1 definitions",
    "epl1-title": "eclipse public license v(?:ersion)? 1 0 the accompanying program",
    "epl2-title": "eclipse public license v(?:ersion)? 2 0 the accompanying program",
    "bsl1-title": "boost software license version 1 0 august 17th 2003",
}

#: Licence, and the sentences that must occur in this order; "!" before one: it must not follow.
RULES = (
    ("MIT", ("mit-grant", "mit-notice-kept")),
    ("MIT-0", ("mit0-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "!bsd-advertising", "!bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "!bsd-advertising", "bsd-endorse")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("Zlib", ("zlib-origin", "zlib-altered")),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Apache-2.0", ("apache2-title", "apache2-grant")),
    ("GPL-1.0-only", ("gpl1-title", "gnu-verbatim")),
    ("GPL-2.0-only", ("gpl2-title", "gnu-verbatim")),
    ("GPL-3.0-only", ("gpl3-title", "gnu-verbatim")),
    ("LGPL-2.0-only", ("lgpl2-title", "gnu-verbatim")),
    ("LGPL-2.1-only", ("lgpl21-title", "gnu-verbatim")),
    ("LGPL-3.0-only", ("lgpl3-title", "gnu-verbatim")),
    ("AGPL-3.0-only", ("agpl3-title", "gnu-verbatim")),
    ("GFDL-1.1-only", ("gfdl11-title", "gnu-verbatim")),
    ("GFDL-1.2-only", ("gfdl12-title", "gnu-verbatim")),
    ("GFDL-1.3-only", ("gfdl13-title", "gnu-verbatim")),
    ("Artistic-1.0", ("artistic1-intent",)),
    ("Artistic-2.0", ("artistic2-terms",)),
    ("MPL-1.1", ("mpl11-title",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("EPL-1.0", ("epl1-title",)),
    ("EPL-2.0", ("epl2-title",)),
    ("BSL-1.0", ("bsl1-title",)),
)


def _names() -> dict[str, str]:
    """Names that notices use, as patterns on plain words, by licence; the more exact come first."""
    out: dict[str, str] = {}

    def versions(family: str, name: str, *numbers: str) -> None:
        for number in numbers:
            words = number.replace(".0", "(?: 0)?").replace(".", " ")
            out[f"{family}-{number}"] = rf"(?:{name})(?: license)?(?: version| v)? ?v?{words}\b"
        out[family] = f"(?:{name})"

    gpl = "(?:general public license|gpl)"
    published = "(?: l?gpl| agpl)?(?: as published by the free software foundation(?: inc)?)?"
    for family, name, numbers in (
            ("GFDL", "(?:gnu )?(?:free documentation license|g?fdl)", ("1.3", "1.2", "1.1")),
            ("AGPL", f"(?:gnu )?(?:affero {gpl}|agpl)", ("3.0", "1.0")),
            ("LGPL", f"(?:gnu )?(?:(?:lesser|library)(?: or library)? {gpl}|lgpl)", ("2.1", "2.0", "3.0")),
            ("GPL", f"(?:gnu )?{gpl}|gnu public license", ("3.0", "2.0", "1.0"))):
        for number in numbers:
            version = number.replace(".0", "(?: 0)?").replace(".", " ")
            exact = rf"(?:(?:{name}){published}(?: either)?(?: version| v)? ?v?{version}(?: of the (?:license|l?gpl))?" \
                    rf"|version {version} of the (?:{name}))"
            later = r"(?:\+| or(?: at your (?:option|choice))?(?: any)? (?:later|newer|higher|above)(?: version)?)"
            out[f"{family}-{number}-or-later"] = f"{exact}{published}{later}"
            out[f"{family}-{number}-only"] = rf"{exact}\b"
        out[family] = f"(?:{name})"
    for code, name in (("BY-NC-SA", "non ?commercial share ?alike"), ("BY-NC-ND", "non ?commercial no ?deriv(?:ative|ate|)s?(?: works)?"),
                       ("BY-NC", "non ?commercial"), ("BY-SA", "share ?alike"), ("BY-ND", "no ?deriv(?:ative|ate|)s?(?: works)?"), ("BY", "")):
        short = code.lower().replace("-", " ")
        versions(f"CC-{code}", f"(?:creative commons|cc)(?: legal code)? (?:{short}|attribution{name and ' '}{name})",
                 "4.0", "3.0", "2.5", "2.0", "1.0")
    out["CC0-1.0"] = "(?:creative commons (?:legal code )?(?:cc0|zero)|cc0|cc zero)(?: 1 0)?(?: universal)?"
    versions("Apache", "apache(?: software)? license|apache|asl", "2.0", "1.1", "1.0")
    versions("MPL", "mozilla public license|mpl", "2.0", "1.1", "1.0")
    versions("EPL", "eclipse public license|epl", "2.0", "1.0")
    versions("CDDL", "common development and distribution license(?: cddl)?|cddl", "1.1", "1.0")
    versions("EUPL", "european union public license|eupl", "1.2", "1.1", "1.0")
    versions("OFL", "(?:sil )?open font license|ofl", "1.1", "1.0")
    versions("Artistic", "(?:perl )?artistic license", "2.0", "1.0")
    out["BSL-1.0"] = "boost(?: software)? license(?: version)?(?: 1 0)?"
    out["0BSD"] = "0bsd|(?:bsd )?(?:zero|0) clause(?: bsd)?"
    for number, name in (("2", "two|simplified|freebsd"), ("3", "three|new|modified|revised"), ("4", "four|original|old")):
        out[f"BSD-{number}-Clause"] = f"(?:{number}|{name})(?: clause)? bsd|bsd (?:{number}|{name})(?: clause)?"
    out["BSD"] = "bsd(?: style| type)?"
    out["MIT-0"] = "mit 0|mit no attribution"
    out["MIT"] = "mit(?: x11| expat| style)?|expat"
    out |= {"X11": "x11", "ISC": "isc", "Zlib": "zlib(?: libpng)?", "Unlicense": "unlicense", "WTFPL": "wtfpl",
            "PostgreSQL": "postgresql license"}
    return {license: rf"(?:{name})(?![^ +])" for license, name in out.items()}


NAMES = _names()
#: Families that a notice can name without a version; a version found in the same text replaces them.
FAMILIES = tuple(name for name in NAMES if any(other.startswith(f"{name}-") for other in NAMES) and name != "MIT")

_NAME = "(?:" + "|".join(NAMES.values()) + ")"
#: Words that can stand between "under" and a licence's name.
_BETWEEN = "the|an?|this|same|terms?|conditions|provisions|and|of|either|permissive|open source"
_NOTICE = (r"(?<![^ ])(?:(?:(?:(?:re)?licensed|released|(?:re)?distributed?|modify|published|provided|available|offered|"
           r"shared)(?: (?!not )\S+){0,5}? under|(?:covered|governed|bound) (?:by|under)|subject to)"
           rf"(?: (?:{_BETWEEN})){{0,9}} |(?=creative commons legal code ))"
           rf"{_NAME}(?:(?: license)? (?:and or|or|and) (?:the |an? )?{_NAME}"
           r"| license apache(?: \S+){0,14}? mit license)*")
#: Passages that name a licence but do not put the text under it.
_NO_NOTICE = (r"(?<![^ ])(?:how to apply these terms to your new (?:programs|libraries) .{0,1800}?any later version"
              r"|how to use this license for your documents .{0,900}?any later version"
              r"|foundation software is covered by the gnu (?:lesser|library) general public license instead"
              r"|with a work licensed under version 3 of the gnu (?:affero )?general public license"
              r"|(?:not|never|no longer)(?: \S+){0,2}? (?:licensed|released|distributed|available|covered) (?:under|by))"
              r"(?![^ ])")

_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_TAG = rf"(?i)SPDX-License-Identifier\s*:\s*[\"'(]*({_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_ID})*)"
#: SPDX identifiers without a capital, digit or hyphen; other such words after a tag are prose.
_SMALL = "blessing|checkmk|curl|diffmark|dtoa|dvipdfm|fwlw|gnuplot|gtkbook|jove|libtiff|lsof|magaz|mailprio|metamail|" \
         "mplus|pkgconf|pnmstitch|psfrag|psutils|radvd|snprintf|swrule|threeparttable|ulem|wwl|xlock|xpp|xzoom"

#: Every notice, tag and known sentence holds one of these words, so other texts are not read further.
_MAY_HAVE = (r"(?i)licen[sc]|permi(?:ssion|tted)|redistribut|unencumbered|misrepresented|waived|creative|general\s+public|"
             rf"\bmit\b(?<=\b(?:under|by|to|or|{_BETWEEN})[^\p{{L}}\p{{N}}]{{1,40}}mit)|"
             r"\b(?:[al]?gpl|g?fdl|apache|asl|bsd|0bsd|expat|x11|isc|mpl|epl|cddl|eupl|ofl|artistic|cc|cc0|zlib|wtfpl)")


def _tagged(body: Column) -> Column:
    """Licences of a text's SPDX tags, in the current spelling; exceptions after ``WITH`` are left out."""
    known = {name.lower(): name for name in [*NAMES, *(name for name, _ in RULES)]}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def spelled(name: Column) -> Column:
        gnu = r"(?i)^((?:[al]?gpl|gfdl)-\d\.\d)"
        name = F.regexp_replace(F.regexp_replace(name, rf"{gnu}\+$", "$1-or-later"), rf"{gnu}$", "$1-only")
        plain = F.regexp_replace(name, r"\+$", "")
        return F.coalesce(table[F.lower(plain)], F.when(plain.rlike(rf"[A-Z0-9-]|^(?:{_SMALL})$"), plain))

    tags = F.transform(F.regexp_extract_all(body, F.lit(_TAG), F.lit(1)),
                       lambda tag: F.split(F.regexp_replace(tag, r"(?i)[ \t)]+WITH[ \t(]+[^ \t)]+", ""),
                                           r"(?i)[ \t)]+(?:AND|OR)[ \t(]+"))
    return F.filter(F.transform(F.flatten(tags), spelled), lambda name: name.isNotNull())


def _first(found: Column, patterns: dict[str, str]) -> Column:
    """The name of the first pattern that a found string matches from end to end."""
    return F.coalesce(*[F.when(found.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in patterns.items()])


def _rule(needed: tuple[str, ...]) -> str:
    return "".join(f"(?! {name[1:]} )" if name.startswith("!") else f"{'.*' * (i > 0)} {name} "
                   for i, name in enumerate(needed))


def find_licenses(documents: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text",
                  sentences: dict[str, str] | None = None,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """Licences named or granted in each text.

    Returns ``keys``, ``sentences`` (identifiers of known sentences in text order, then
    ``notice:`` and ``spdx:`` with each licence so named) and ``licenses`` (SPDX
    identifiers, sorted, distinct; empty for null texts and texts without any).  A
    notice without a version gives the family, such as ``GPL`` or ``BSD``, unless the
    text shows the version elsewhere.  A full GNU text alone counts as ``-only``.
    """
    known = SENTENCES if sentences is None else sentences
    body = F.coalesce(F.col(text), F.lit(""))
    may_have = body.rlike(_MAY_HAVE) if sentences is None else F.lit(True)
    # A plus sign counts only after a version.  One class for all the rest: a repeated group would recurse for each character.
    words = F.regexp_replace(F.regexp_replace(F.lower(body), r"(?<!\d)\+", " "), r"[^\p{L}\p{N}+]+", " ")
    words = F.regexp_replace(F.trim(F.regexp_replace(words, "licence", "license")), _NO_NOTICE, "")
    nothing = F.array().cast("array<string>")
    read = documents.select(*keys, F.when(may_have, body).alias("body"), F.when(may_have, words).alias("words"))
    any_sentence = rf"(?<![^ ])(?:{'|'.join(known.values())})(?![^ ])"
    found = read.select(
        *keys, F.transform(F.regexp_extract_all("words", F.lit(any_sentence), F.lit(0)),
                           lambda s: _first(s, known)).alias("known"),
        F.transform(F.flatten(F.transform(
            F.regexp_extract_all("words", F.lit(_NOTICE), F.lit(0)),
            lambda notice: F.regexp_extract_all(F.regexp_replace(notice, " license apache .* mit license", " mit license"),
                                                F.lit(rf"(?<![^ ]){_NAME}"), F.lit(0)))),
            lambda name: _first(name, NAMES)).alias("noticed"),
        _tagged(F.col("body")).alias("tagged"))
    found = found.select(*keys, *[F.coalesce(c, nothing).alias(c) for c in ("known", "noticed", "tagged")])
    in_order = F.concat(F.lit(" "), F.array_join("known", "  "), F.lit(" "))
    ruled = F.filter(F.array(*[F.when(in_order.rlike(_rule(needed)), F.lit(license)) for license, needed in rules]),
                     lambda name: name.isNotNull())
    named = found.select(*keys, F.concat("known", F.transform("noticed", lambda name: F.concat(F.lit("notice:"), name)),
                                         F.transform("tagged", lambda name: F.concat(F.lit("spdx:"), name))
                                         ).alias("sentences"),
                         F.array_sort(F.array_distinct(F.concat(ruled, "noticed", "tagged"))).alias("licenses"))
    exact = F.filter("licenses", lambda name: ~name.isin(*FAMILIES) | ~F.exists(
        "licenses", lambda other: other.rlike(r"-\d") & (F.regexp_replace(other, r"-\d.*", "") == name)))
    return named.select(*keys, "sentences", exact.alias("licenses"))
