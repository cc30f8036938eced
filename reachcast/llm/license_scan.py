"""Recognise licences by the order of their sentences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All patterns are for normalised text: lower case, with one space for all but letters and digits.
UNDER = (r"(?:(?:licensed|released|distributed|published|available|provided|modify it|subject) "
         r"(?:under|to) (?:either (?:of )?)?(?:(?:an?|the) )?(?:terms (?:and conditions )?of "
         r"(?:(?:an?|the) )?)?|spdx license identifier )")
VERSION = r"(?:licen[cs]e )?(?:version |v ?)?"


def _gnu(kind: str, short: str, version: str) -> str:
    """A GNU licence by name, with its version after or before it."""
    return (rf"(?:gnu )?(?:{kind}public licen[cs]e(?: {short})?|{short}) ?(?:as published by the free "
            rf"software foundation )?(?:either )?{VERSION}{version}"
            rf"|version {version} of the gnu {kind}public license(?! into a single)")


COMMONS = {"cc_by_nc": "attribution non ?commercial", "cc_by": "attribution",
           "cc_by_sa": "attribution share ?alike", "cc_by_nd": "attribution no ?deriv(?:ative)?s",
           "cc_by_nc_sa": "attribution non ?commercial share ?alike",
           "cc_by_nc_nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
COMMONS_VERSIONS = {"4.0": "", "3.0": "_3", "2.5": "_2_5", "2.0": "_2"}

# Licences as they are named after ``UNDER``.
NAMES = {
    "mit_named": "mit(?: licen[cs]e)?|expat licen[cs]e",
    "apache_named": f"apache (?:software )?{VERSION}2(?: 0)?",
    "gpl3_named": _gnu("general ", "gpl", "3(?: 0)?"),
    "gpl2_named": _gnu("general ", "gpl", "2(?: 0)?"),
    "lgpl3_named": _gnu("lesser general ", "lgpl", "3(?: 0)?"),
    "lgpl21_named": _gnu("lesser general ", "lgpl", "2 1"),
    "lgpl2_named": _gnu("(?:library|lesser) general ", "lgpl", "2(?: 0)?(?! 1 )"),
    "agpl3_named": _gnu("affero general ", "agpl", "3(?: 0)?"),
    "mpl2_named": f"(?:mozilla public |mpl ?){VERSION}2(?: 0)?",
    "mpl11_named": f"(?:mozilla public |mpl ?){VERSION}1 1",
    "epl2_named": f"(?:eclipse public |epl ?){VERSION}2(?: 0)?",
    "bsd2_named": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_named": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "isc_named": "isc(?: licen[cs]e)?",
    "boost_named": f"(?:boost software |bsl ?){VERSION}1 0",
    "zlib_named": "zlib(?: licen[cs]e)?",
    "cc0_named": "(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?",
    **{name + end: f"(?:{name.replace('_', ' ')}|creative commons {kind})(?: licen[cs]e)? "
                   f"{version.replace('.', ' ')}"
       for version, end in COMMONS_VERSIONS.items() for name, kind in COMMONS.items()},
}

# Sentences and headings of the licences' own texts.
SENTENCES = {
    "mit_notice": "the above copyright notice and this permission notice (?:including the next "
                  "paragraph )?shall be included in all copies or substantial portions of the software",
    "as_is": "the software is provided as is without warranty of any kind",
    "apache_text": "apache license version 2 0 january 2004",
    "gpl3_text": "gnu general public license version 3 29 june 2007",
    "gpl2_text": "gnu general public license version 2 june 1991",
    "lgpl3_text": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21_text": "gnu lesser general public license version 2 1 february 1999",
    "lgpl2_text": "gnu library general public license version 2 june 1991",
    "agpl3_text": "gnu affero general public license version 3 19 november 2007",
    "mpl2_text": "mozilla public license version 2 0 1 definitions",
    "mpl11_text": "mozilla public license version 1 1 1 definitions",
    "epl2_text": "eclipse public license v 2 0 the accompanying program",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification "
                 "are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this "
                  "list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this "
                  "list of conditions and the following disclaimer in the documentation and or "
                  "other materials provided with the distribution",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must "
                       "display the following acknowledge?ment",
    "bsd_endorse": "may (?:not )?be used to endorse or promote products derived from this software",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose "
                 "with or without fee is hereby granted provided that the above copyright notice and "
                 "this permission notice appear in all copies",
    "boost_text": "boost software license version 1 0 august 17th 2003",
    "zlib_warranty": "this software is provided as is without any express or implied warranty",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "cc0_text": "cc0 1 0 universal",
    "unlicense_text": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}

# A licence is found where its sentences follow each other; other sentences may lie between.
# After "!", none of the names may be the next known sentence.
RULES = {
    "MIT": [["mit_named"], ["mit_notice", "as_is"]],
    "Apache-2.0": [["apache_named"], ["apache_text"]],
    "GPL-3.0": [["gpl3_named"], ["gpl3_text"]],
    "GPL-2.0": [["gpl2_named"], ["gpl2_text"]],
    "LGPL-3.0": [["lgpl3_named"], ["lgpl3_text"]],
    "LGPL-2.1": [["lgpl21_named"], ["lgpl21_text"]],
    "LGPL-2.0": [["lgpl2_named"], ["lgpl2_text"]],
    "AGPL-3.0": [["agpl3_named"], ["agpl3_text"]],
    "MPL-2.0": [["mpl2_named"], ["mpl2_text"]],
    "MPL-1.1": [["mpl11_named"], ["mpl11_text"]],
    "EPL-2.0": [["epl2_named"], ["epl2_text"]],
    **{f"{name.upper().replace('_', '-')}-{version}": [[name + end]]
       for version, end in COMMONS_VERSIONS.items() for name in COMMONS},
    "CC0-1.0": [["cc0_named"], ["cc0_text"]],
    "BSD-2-Clause": [["bsd2_named"],
                     ["bsd_grant", "bsd_source", "bsd_binary", "!bsd_advertising|bsd_endorse"]],
    "BSD-3-Clause": [["bsd3_named"],
                     ["bsd_grant", "bsd_source", "bsd_binary", "!bsd_advertising", "bsd_endorse"]],
    "BSD-4-Clause": [["bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorse"]],
    "ISC": [["isc_named"], ["isc_grant"]],
    "BSL-1.0": [["boost_named"], ["boost_text"]],
    "Zlib": [["zlib_named"], ["zlib_warranty", "zlib_altered"]],
    "Unlicense": [["unlicense_text"]],
    "All rights reserved": [["reserved"]],
}


def _in_order(way: list[str]) -> str:
    """A pattern for known sentences, each followed by a space, in the order of ``way``.

    The first place for each sentence leaves most room for the rest, so it is kept for good
    (an atomic group), and matching takes one pass however many notices a text has.
    """
    pattern = "^"
    for name, after in zip(way, [*way[1:], ""]):
        if not name.startswith("!"):
            unless = f"(?!(?:{after[1:]}) )" if after.startswith("!") else ""
            pattern += f"(?>.*?(?<= ){name} {unless})"
    return pattern


def normalised(text: Column) -> Column:
    """Lower-case words with a space around each: line ends and comment marks don't count."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` and ``licenses`` of every row of ``docs``.

    ``sentences`` names the known sentences in the order of the text, ``licenses`` the
    licences whose rules match them, in the order of ``RULES``. Both are empty for texts
    without any, null and empty ones included. Sentences may be wrapped, stand in comments or
    be part of longer ones. Whole texts are scanned where they are read.
    """
    any_of = lambda patterns: "(?:" + "|".join(patterns) + ")"
    known = f"(?<= )(?:{UNDER}{any_of(NAMES.values())}|{any_of(SENTENCES.values())})(?= )"
    whole = {**{name: f"^{UNDER}(?:{p})$" for name, p in NAMES.items()},
             **{name: f"^(?:{p})$" for name, p in SENTENCES.items()}}
    name_of = lambda s: reduce(lambda case, item: case.when(s.rlike(item[1]), item[0]),
                               whole.items(), F.when(F.lit(False), ""))
    found = F.transform(F.regexp_extract_all(normalised(F.col("text")), F.lit(known), F.lit(0)),
                        name_of)
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    return docs.select("doc_id", F.coalesce(found, F.array().cast("array<string>"))
                       .alias("sentences")).select(
        "doc_id", "sentences", F.array_compact(F.array(
            *[F.when(line.rlike("|".join(map(_in_order, ways))), F.lit(name))
              for name, ways in RULES.items()])).alias("licenses"))
