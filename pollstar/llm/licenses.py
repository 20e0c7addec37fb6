"""Recognise software and content licences in whole texts, sentence by sentence.

Sentences that speak of licensing are normalised and mapped to the identifiers
of known licence sentences.  The sequence of identifiers is then matched
against ordered licence rules; a rule uses up the sentences that it matches,
so a general rule further down does not report them again.

Every step is a DataFrame expression on the document's own row: no shuffle and
no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Only sentences with one of these stems are looked at.
STEMS = r"(?i)licen[sc]e|copyright|redistribut|warrant|permission|liable|public domain|spdx"

#: Known licence sentences: identifier and normalised words (lower case, # for a number).
#: A line is known by the first entry whose words begin in it; they can go on in the next lines of the sentence.
SENTENCES = [
    ("SpdxMIT", "spdx license identifier mit"),
    ("SpdxApache", "spdx license identifier apache"),
    ("SpdxLGPL", "spdx license identifier lgpl"),
    ("SpdxAGPL", "spdx license identifier agpl"),
    ("SpdxGPL", "spdx license identifier gpl"),
    ("SpdxBSD", "spdx license identifier bsd"),
    ("SpdxMPL", "spdx license identifier mpl"),
    ("SpdxEPL", "spdx license identifier epl"),
    ("SpdxISC", "spdx license identifier isc"),
    ("SpdxZlib", "spdx license identifier zlib"),
    ("SpdxBoost", "spdx license identifier bsl"),
    ("SpdxCDDL", "spdx license identifier cddl"),
    ("SpdxArtistic", "spdx license identifier artistic"),
    ("Unlicense", "spdx license identifier unlicense"),
    ("CCzero", "spdx license identifier cc#"),
    ("CCbyncnd", "spdx license identifier cc by nc nd"),
    ("CCbyncsa", "spdx license identifier cc by nc sa"),
    ("CCbync", "spdx license identifier cc by nc"),
    ("CCbynd", "spdx license identifier cc by nd"),
    ("CCbysa", "spdx license identifier cc by sa"),
    ("CCby", "spdx license identifier cc by"),
    ("CCbyncnd", "licensed under cc by nc nd"),
    ("CCbyncsa", "licensed under cc by nc sa"),
    ("CCbync", "licensed under cc by nc"),
    ("CCbynd", "licensed under cc by nd"),
    ("CCbysa", "licensed under cc by sa"),
    ("CCby", "licensed under cc by"),
    ("CCbyncsa", "creative commons attribution noncommercial sharealike"),
    ("CCbync", "creative commons attribution noncommercial"),
    ("CCbysa", "creative commons attribution sharealike"),
    ("CCby", "creative commons attribution"),
    ("CCzero", "cc# public domain dedication"),
    ("MITref", "under the mit license"),
    ("MITref", "under the terms of the mit license"),
    ("MITperm", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("MITnotice", "the above copyright notice and this permission notice shall be included in all copies"),
    ("ISCperm", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("AsIs", "the software is provided as is"),
    ("NoLiability", "in no event shall the authors or copyright holders be liable"),
    ("ApacheRef", "under the apache license"),
    ("ApacheUse", "you may not use this file except in compliance with the license"),
    ("ApacheCopy", "you may obtain a copy of the license at"),
    ("ApacheAsIs", "distributed under the license is distributed on an as is basis"),
    ("FullTextStart", "everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("FullTextEnd", "use the gnu lesser general public license instead of this license"),
    ("FullTextEnd", "use the gnu library general public license instead of this license"),
    ("FullTextEnd", "how to apply and follow the gnu agpl"),
    ("FullTextEnd", "acceptance of any version is permanent authorization for you to choose that version for the library"),
    ("LGPLref", "gnu lesser general public license"),
    ("LGPLref", "gnu library general public license"),
    ("AGPLref", "gnu affero general public license"),
    ("GPLref", "gnu general public license"),
    ("BSDperm", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("BSDsource", "redistributions of source code must retain the above copyright notice"),
    ("BSDbinary", "redistributions in binary form must reproduce the above copyright notice"),
    ("BSDendorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSDasIs", "this software is provided by the copyright holders and contributors as is"),
    ("BSDref", "under the bsd license"),
    ("MPLref", "subject to the terms of the mozilla public license"),
    ("MPLref", "under the mozilla public license"),
    ("EPLref", "under the terms of the eclipse public license"),
    ("BoostPerm", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("BoostRef", "under the boost software license"),
    ("ZlibPerm", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("ArtisticRef", "artistic license"),
    ("CDDLref", "common development and distribution license"),
    ("Unlicense", "this is free and unencumbered software released into the public domain"),
    ("PublicDomain", "released into the public domain"),
    ("Reserved", "all rights reserved"),
    ("Copyright", "copyright"),
]

#: The full text of a GNU licence after its title.  It names the other licences without stating them.
_FULL_TEXT = r"(?: (?:Copyright|Unknown)\S*)*+ FullTextStart\S*(?: (?!FullTextEnd)\w\S*)*+ FullTextEnd\S*"


def _later(wanted: str) -> str:
    """A sentence further on in the same BSD text.  What lies between is never gone through twice, however long it is."""
    return rf"(?: (?!{wanted}|BSDperm)\w\S*)*+ {wanted}\S*"


#: Ordered rules: licence name and a pattern over " Id Id-version ... ".  Group 1, if any, is the version.
RULES = [
    ("AGPL", r" AGPLref(-\S+)?" + _FULL_TEXT),
    ("LGPL", r" LGPLref(-\S+)?" + _FULL_TEXT),
    ("GPL", r" GPLref(-\S+)?" + _FULL_TEXT),
    ("BSD-3-Clause", r" BSDperm\S*" + _later("BSDsource") + _later("BSDbinary") + _later("BSDendorse") + r"( BSDasIs\S*)?"),
    ("BSD-2-Clause", r" BSDperm\S*" + _later("BSDsource") + _later("BSDbinary") + r"( BSDasIs\S*)?"),
    ("BSD-3-Clause", r" SpdxBSD-3\S*"),
    ("BSD-2-Clause", r" SpdxBSD-2\S*"),
    ("MIT", r" MITperm\S*( MITnotice\S*)?( AsIs\S*)?( NoLiability\S*)?"),
    ("ISC", r" (?:ISCperm|SpdxISC)\S*( AsIs\S*)?"),
    ("Apache", r" (?:ApacheRef|SpdxApache)(-\S+)?( ApacheUse\S*)?( ApacheCopy\S*)?( ApacheAsIs\S*)?"),
    ("MIT", r" (?:MITref|SpdxMIT)\S*"),
    ("BSD", r" (?:BSDref|SpdxBSD)\S*"),
    ("AGPL", r" (?:AGPLref|SpdxAGPL)(-\S+)?"),
    ("LGPL", r" (?:LGPLref|SpdxLGPL)(-\S+)?"),
    ("GPL", r" (?:GPLref|SpdxGPL)(-\S+)?"),
    ("MPL", r" (?:MPLref|SpdxMPL)(-\S+)?"),
    ("EPL", r" (?:EPLref|SpdxEPL)(-\S+)?"),
    ("Boost", r" (?:BoostPerm|BoostRef|SpdxBoost)\S*"),
    ("Zlib", r" (?:ZlibPerm|SpdxZlib)\S*"),
    ("Artistic", r" (?:ArtisticRef|SpdxArtistic)(-\S+)?"),
    ("CDDL", r" (?:CDDLref|SpdxCDDL)(-\S+)?"),
    ("CC-BY-NC-ND", r" CCbyncnd(-\S+)?"),
    ("CC-BY-NC-SA", r" CCbyncsa(-\S+)?"),
    ("CC-BY-NC", r" CCbync(-\S+)?"),
    ("CC-BY-ND", r" CCbynd(-\S+)?"),
    ("CC-BY-SA", r" CCbysa(-\S+)?"),
    ("CC-BY", r" CCby(-\S+)?"),
    ("CC0", r" CCzero\S*"),
    ("Unlicense", r" Unlicense\S*"),
    ("Public-Domain", r" PublicDomain\S*"),
]
#: Rules whose group 1 is a version; the others have groups that only repeat.
VERSIONED = {"Apache", "AGPL", "LGPL", "GPL", "MPL", "EPL", "Artistic", "CDDL",
             "CC-BY-NC-ND", "CC-BY-NC-SA", "CC-BY-NC", "CC-BY-ND", "CC-BY-SA", "CC-BY"}

#: Sentences end at punctuation, at lines without a word, also within comments, and before a
#: line such as "Copyright 2020", but not before the version of a licence ("v. 2.0", "; either
#: version 2") or the name after an SPDX tag.
_SENTENCE_END = (r"(?<=[.;:!?])(?<!\b[vV]\.)(?<!-Identifier:)\s+(?![\s*#/;%-]*either\s)|\n[\s*#/;%-]*\n"
                 r"|\n(?=[ \t*#/;%-]*(?i:copyright[ \t]+(?:\(c\)|©|[0-9])))")
#: Words and characters of the longest known sentence: it reaches over as many lines at most.
_MOST_WORDS = max(len(words.split()) for _, words in SENTENCES)
_MOST_CHARS = max(len(words) for _, words in SENTENCES)
_VERSION = r"(?i)(?:version|licen[sc]e,?|\bv\.?|by[-a-z ]*|gpl-|apache-|mpl-|epl-|bsd-|cddl-|artistic-)\s*([0-9]+(?:\.[0-9]+)*)"


def _constant(rows: list[tuple[str, ...]], *names: str) -> Column:
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row, strict=True)]) for row in rows])


def _words(sentence: Column) -> Column:
    plain = F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")
    return F.regexp_replace(plain, "[0-9]+( [0-9]+)*", "#")


def _identify(sentence: Column) -> Column:
    """Identifiers of the licence sentences in a sentence of one or more lines, such as ``ApacheRef-2.0``; "Unknown" if it has none.

    Lines are looked at one by one, as notices often have no full stop, each
    with what follows it, as known sentences can wrap.  What a known sentence
    takes up of the next lines is not looked at again.
    """
    lines = F.filter(F.transform(F.split(sentence, r"\n"), lambda s: F.struct(s.alias("text"), F.trim(_words(s)).alias("words"))),
                     lambda line: line["words"] != "")
    return F.get(F.transform(F.array(lines), _identify_lines), 0)


def _identify_lines(lines: Column) -> Column:
    def state(found: Column, taken: Column) -> Column:
        return F.struct(found.alias("found"), taken.cast("int").alias("taken"))

    def look(so_far: Column, line: Column) -> Column:
        size, taken = F.length(line["words"]), so_far["taken"]
        after = F.array_join(F.transform(F.slice(lines, line["at"] + 1, F.lit(_MOST_WORDS)), lambda x: x["words"]), " ")
        ahead = F.substring(F.concat(line["words"], F.lit(" "), after), taken + 1, size + _MOST_CHARS)

        def begins(known: Column) -> Column:
            return F.position(known["words"], ahead).between(F.lit(1), size - taken)

        def add(known: Column) -> Column:
            end = taken + F.position(known["words"], ahead) + F.length(known["words"]) - 1
            return F.when(known.isNull(), state(so_far["found"], F.greatest(F.lit(0), taken - size - 1))).otherwise(
                state(F.concat(so_far["found"], F.array(F.struct(known["id"].alias("id"), line["at"].alias("at")))),
                      F.greatest(F.lit(0), end - size - 1)))

        return F.get(F.transform(F.array(F.get(F.filter(_constant(SENTENCES, "id", "words"), begins), 0)), add), 0)

    def versioned(found: Column) -> Column:
        def name(one: Column, i: Column) -> Column:
            until = F.coalesce(F.get(found, i + 1)["at"], F.size(lines) + 1)
            text = F.array_join(F.transform(F.slice(lines, one["at"], until - one["at"]), lambda x: x["text"]), " ")
            version = F.regexp_extract(text, _VERSION, 1)
            return F.concat(one["id"], F.when(version != "", F.concat(F.lit("-"), version)).otherwise(""))

        return F.when(F.size(found) > 0, F.transform(found, name)).otherwise(F.array(F.lit("Unknown")))

    numbered = F.transform(lines, lambda x, i: F.struct(x["words"].alias("words"), (i + 1).alias("at")))
    start = state(F.array().cast("array<struct<id:string,at:int>>"), F.lit(0))
    return F.aggregate(numbered, start, look, lambda end: versioned(end["found"]))


def _match(sequence: Column) -> Column:
    """Names of the rules that match a sequence, each using up what it matches."""
    rules = _constant([(n, p, "1" if n in VERSIONED else "0") for n, p in RULES], "name", "pattern", "group")
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        found = F.regexp_extract_all(state["left"], rule["pattern"], rule["group"].cast("int"))
        named = F.transform(found, lambda v: F.when(rule["group"] == "1", F.concat(rule["name"], v)).otherwise(rule["name"]))
        return F.struct(F.regexp_replace(state["left"], rule["pattern"], " ~").alias("left"),
                        F.array_union(state["names"], named).alias("names"))

    return F.aggregate(rules, start, apply, lambda state: state["names"])


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, sentences (identifiers in text order) and licenses (names in rule order, each once).

    Sentences on licensing that are not known are listed as "Unknown".  Null
    and empty texts have neither; repeated rows give a row each; other
    columns are ignored.
    """
    none = F.array().cast("array<string>")
    spoken = F.filter(F.split(F.col("text"), _SENTENCE_END), lambda s: s.rlike(STEMS))
    sentences = F.when(F.col("text").rlike(STEMS), F.flatten(F.transform(spoken, _identify))).otherwise(none)
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .select("doc_id", sentences.alias("sentences"))
            .withColumn("licenses", F.when(F.size("sentences") > 0, _match(
                F.concat(F.lit(" "), F.array_join("sentences", " ")))).otherwise(none)))
