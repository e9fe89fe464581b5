"""Licence recognition by sentence rules.

A text is cut into sentences, each normalised (lower case, single spaces, no
comment marks or outer punctuation).  Known licence sentences map to identifiers; the text is
then a sequence of identifiers, and ordered rules name the licence of each run
that they match.  Earlier rules win, and an identifier serves one rule only.
SPDX tags name their licences themselves.  Sentences that speak of a licence but are
not known are counted as unknown.

Edge cases: NULL and empty texts have no sentences and no licences.  Repeated
rows are read each on their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAMED = r"(?:this [\w ]+ is )?(?:released|licensed|distributed|available) under (?:the terms of )?(?:the |an? )?"
_FREE = r"(?:this|[\w.+-]+) ?[\w ]* is free software[:;,] you can redistribute it and/or modify it under "
# GNU licences by the start of their identifier: name, words before "public licence", versions.
_GNU = {"agpl": ("AGPL", "affero general", ("3",)), "lgpl": ("LGPL", "(?:lesser|library) general", ("2.1", "2", "3")),
        "gpl": ("GPL", "general", ("2", "3"))}
# Creative Commons licences by their short names.
_CC = {"by": "attribution", "by-sa": "attribution-sharealike", "by-nd": "attribution-noderivatives",
       "by-nc": "attribution-noncommercial", "by-nc-sa": "attribution-noncommercial-sharealike",
       "by-nc-nd": "attribution-noncommercial-noderivatives"}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


# Short names that people state licences by, by SPDX identifier.
_VERSION = r"[- ]?(?:licen[sc]e,? )?(?:version |v\.? ?)?"
_GNU_SHORT = {f"{name}-{version if '.' in version else version + '.0'}":
              rf"(?:gnu )?{start}{_VERSION}{version.replace('.', '[.]')}(?:\.0)?(?:\+|,? or (?:any )?later(?: version)?|-or-later|-only)?"
              for start, (name, _, versions) in _GNU.items() for version in versions}
SHORT_NAMES = {
    "MIT": r"mit",
    "Apache-2.0": rf"apache(?: software)?{_VERSION}2(?:\.0)?",
    **_GNU_SHORT,
    "BSD-3-Clause": r"(?:(?:3|three)[- ]clause|new|modified|revised) bsd|bsd[- ](?:3|three)[- ]clause",
    "BSD-2-Clause": r"(?:(?:2|two)[- ]clause|simplified) bsd|bsd[- ](?:2|two)[- ]clause|freebsd",
    "BSD": r"bsd",
    "MPL-2.0": rf"(?:mpl|mozilla public){_VERSION}2\.0",
    "EPL-2.0": rf"(?:epl|eclipse public){_VERSION}2\.0",
    "BSL-1.0": rf"boost(?: software)?(?:{_VERSION}1\.0)?",
    "Unlicense": r"unlicense",
    "Zlib": r"zlib",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|zero)(?:[- ]1\.0)?(?: universal)?",
}


def _digits(version: str) -> str:
    return version.removesuffix(".0").replace(".", "")


def _gnu_sentences() -> dict[str, str]:
    """Short statements and standard headers of every GNU licence and version."""
    found = {}
    for start, (_, words, versions) in _GNU.items():
        name = rf"gnu {words} public licen[sc]e"
        for version in versions:
            number = version.replace(".", r"\.") + (r"(?:\.0)?" if "." not in version else "") + r"(?![.\d]*\d)"
            found[f"{start}{_digits(version)}-name"] = rf"{_NAMED}{name},? (?:version |v)?{number}(?:,? or (?:\(at your option\) )?(?:any )?later(?: version)?)?"
            found[f"{start}{_digits(version)}-free"] = (rf"{_FREE}(?:the terms of )?(?:version {number} of )the {name}.*"
                                             rf"|{_FREE}(?:the terms of )?the {name}\b.*?\bversion {number}.*")
        found[f"{start}-free"] = rf"{_FREE}(?:the terms of )?the {name}\b.*"
    return found


# Identifiers of known sentences, by a pattern for the whole normalised sentence.
SENTENCES = {
    "mit-name": r"(?:this \w+ is )?(?:released|licensed|distributed|available) under the (?:terms of the )?mit licen[sc]e",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all .*",
    "mit-warranty": r"the software is provided \"as is\", without warranty of any kind.*",
    "apache2-name": r"(?:(?:this \w+ is )?(?:released|licensed)|.{1,80} licenses this file to you) under the apache licen[sc]e,? version 2\.0(?: \(the \"license\"\))?",
    "apache2-use": r"you may not use this file except in compliance with the license",
    "apache2-copy": r"you may obtain a copy of the license at.*",
    "apache2-warranty": r"unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an .*",
    "apache2-limits": r"see the license for the specific language governing permissions and limitations under the license",
    **_gnu_sentences(),
    "gpl-free": r"this program is free software[:;] you can redistribute it and/or modify it under .*",
    "gpl-warranty": r"this \w+ is distributed in the hope that it will be useful, but without any warranty.*",
    "gnu-details": r"see the gnu (?:\w+ )?general public licen[sc]e for more details",
    "gnu-copy": r"you should have received a copy of the gnu (?:\w+ )?general public licen[sc]e .*",
    **{f"{licence.lower()}-short": rf"{_NAMED}(?:{name})(?: licen[sc]e)?(?:[ ,(–—-]*(?:please )?see .*)?" for licence, name in SHORT_NAMES.items()},
    "bsd-source": r"(?:- )?redistributions of source code must retain .*",
    "bsd-binary": r"(?:- )?redistributions in binary form must reproduce .*",
    "bsd-endorse": r"(?:- )?neither the name .* may be used to endorse or promote products .*",
    "boost-grant": r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and .*",
    "unlicense-free": r"this is free and unencumbered software released into the public domain",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted .*",
    "mpl2-name": r"this source code form is subject to the terms of the mozilla public licen[sc]e, v(?:\.|ersion) ?2\.0"
                 rf"|{_NAMED}mozilla public licen[sc]e,? (?:v\.? ?|version )?2\.0",
    "isc-grant": r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee "
                 r"is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-name": rf"{_NAMED}isc licen[sc]e",
    **{f"cc-{short}{_digits(version)}-name":
       rf"(?:this [\w ]+ is )?licensed under (?:(?:the |an? )?creative commons {words} {version}(?: \w+)?(?: licen[sc]e)?|(?:the )?cc {short} {version}(?: licen[sc]e)?)"
       .replace(version, version.replace(".", r"\."))
       for short, words in _CC.items() for version in _CC_VERSIONS},
    "cc-copy": r"to view a copy of this licen[sc]e, visit .*",
    "cc0-name": r"(?:this [\w ]+ is )?(?:released|dedicated) (?:under|to) cc0.*",
    "public-domain": r"(?:this [\w ]+ is )?(?:(?:released|dedicated|placed) )?(?:in|to|into) the public domain.*",
}
# Licences and the identifier sequences that state them, tried in this order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache2-name", "apache2-use", "apache2-copy")),
    ("Apache-2.0", ("apache2-name",)),
    ("MIT", ("mit-name",)),
    *((f"{name}-{version if '.' in version else version + '.0'}", (f"{start}{_digits(version)}-{form}",))
      for start, (name, _, versions) in _GNU.items() for version in versions for form in ("name", "free")),
    *((name, (f"{start}-free",)) for start, (name, _, _) in _GNU.items()),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-free",)),
    ("MPL-2.0", ("mpl2-name",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-name",)),
    *((f"CC-{short.upper()}-{version}", (f"cc-{short}{_digits(version)}-name",))
      for short in _CC for version in _CC_VERSIONS),
    ("CC0-1.0", ("cc0-name",)),
    # A statement of its own: the public domain is no licence, and CC0 is not meant.
    ("public domain", ("public-domain",)),
    *((licence, (f"{licence.lower()}-short",)) for licence in SHORT_NAMES),
)

# SPDX tags name licences by identifier; "or", "and" and "with" join several.
_TAG = re.compile(r"spdx-license-identifier: ?([\w.+()-]+(?: (?:or|and|with) [\w.+()-]+)*)")
_SPDX = {licence.lower(): licence for licence, _ in RULES if " " not in licence}
_KNOWN = [(name, re.compile(pattern, re.S)) for name, pattern in SENTENCES.items()]
# Marks that start the lines of a comment.
_COMMENT = re.compile(r"^[ \t]*(?:#+|//+|/?\*+/?|--|;+|%+)(?:[ \t]+|$)", re.M)
# A new line with a capital starts a sentence, unless a licence's name runs on there.
_END = re.compile(r"(?<=[.!?])(?<!\bv\.)\s+|(?<=;)\s+(?=you may not use this file)|\n\s*\n"
                  r"|\n(?=[A-Z])(?!(?:GNU|Affero|Lesser|Library|General|Public|Licen[sc]e|Free Software|Software Foundation|Foundation|"
                  r"Mozilla|Apache|MIT|Creative Commons|Commons|Attribution|International|Version)\b)")
_HINT = re.compile(r"licen[sc]e|permission|software|redistribut|cc0|public domain|warranty")


def _tagged(expression: str) -> list[str]:
    """Identifiers of the licences in an SPDX expression."""
    names = [re.sub(r"-only$|-or-later$|\+$", "", word.strip("()")) for word in re.split(r" (?:or|and) | with \S+", expression) if word]
    return [f"spdx:{_SPDX.get(name, name)}" for name in names]


@lru_cache(maxsize=1 << 14)
def _known(plain: str) -> str | None:
    return next((name for name, pattern in _KNOWN if pattern.fullmatch(plain)), None)


def sentence_ids(text: str | None) -> tuple[list[str], int]:
    """Identifiers of a text's known sentences in order, and how many others name a licence."""
    found, unknown = [], 0
    lowered = (text or "").lower()
    if not _HINT.search(lowered):
        return found, unknown
    for sentence in _END.split(_COMMENT.sub("", text)):
        sentence = sentence.lower()
        if _HINT.search(sentence):
            plain = " ".join(sentence.split()).strip(" .!?*#/;:")
            tags = [name for tag in _TAG.findall(plain) for name in _tagged(tag)]
            name = None if tags else _known(plain)
            if tags:
                found += tags
            elif name:
                found.append(name)
            elif re.search("licen[sc]ed? ", plain):
                unknown += 1
    return found, unknown


def match_rules(found: list[str]) -> list[str]:
    """Licences that the rules name, in the order of their place in the text."""
    open_, named = list(found), {}
    for licence, wanted in RULES:
        for at in range(len(open_) - len(wanted) + 1):
            if tuple(open_[at:at + len(wanted)]) == wanted:
                named[at] = licence
                open_[at:at + len(wanted)] = [None] * len(wanted)
    named |= {at: name.removeprefix("spdx:") for at, name in enumerate(open_) if name and name.startswith("spdx:")}
    return list(dict.fromkeys(named[at] for at in sorted(named)))


def find_licences(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, sentence_ids, licences and unknown_sentences."""
    @F.pandas_udf("sentence_ids array<string>, licences array<string>, unknown_sentences long")
    def recognise(texts: pd.Series) -> pd.DataFrame:
        found = [sentence_ids(text) for text in texts]
        return pd.DataFrame({"sentence_ids": [ids for ids, _ in found], "licences": [match_rules(ids) for ids, _ in found],
                             "unknown_sentences": [unknown for _, unknown in found]})
    return docs.select(F.col(id_col), recognise("text").alias("found")).select(id_col, "found.*")
