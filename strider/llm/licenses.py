"""License notices in documents, found by ordered signature rules.

Each license has a name pattern, and each name gives one rule for an SPDX tag,
one for a grant ("licensed under ...") and one for a plain mention.  Short names
such as "GPLv3" give the latter two, and words such as "MIT" the grant alone.
Sentences of the common license texts are rules of their own.  A rule's
regular expression runs only where its keyword occurs.  Among overlapping
detections, one that lies inside another of a higher rank is suppressed.
Everything runs as built-in Spark functions on the text of one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import read_table

# Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, keyword, and name of each license.  Names are patterns over lower-case
# words with one space between them; a version's dot is a space too.
LICENSES = [
    ("0bsd", "bsd", "0bsd license|bsd zero clause license"),
    ("aal", "attribution", "attribution assurance license"),
    ("afl-2.1", "academic", "academic free license (v|version )?2 1"),
    ("afl-3.0", "academic", "academic free license (v|version )?3 0"),
    ("agpl-3.0", "affero", "(gnu )?affero general public license( v| version)?( ?3)?( 0)?"),
    ("apache-1.1", "apache", "apache (software )?license (v|version )?1 1"),
    ("apache-2.0", "apache", "apache (software )?license( v| version)?( ?2)?( 0)?"),
    ("apsl-2.0", "apple", "apple public source license( v| version)?( ?2)?( 0)?"),
    ("artistic-1.0", "artistic", "artistic license (v|version )?1 0"),
    ("artistic-2.0", "artistic", "artistic license( v| version)?( ?2)?( 0)?"),
    ("beerware", "beer", "beer ?ware license"),
    ("blueoak-1.0.0", "oak", "blue oak model license( 1 0 0)?"),
    ("bsd-2-clause", "bsd", "(simplified|freebsd|2 clause|two clause) bsd license|bsd 2 clause( license)?"),
    ("bsd-3-clause", "bsd", "(new|modified|revised|3 clause|three clause) bsd license|bsd 3 clause( license)?"),
    ("bsd-4-clause", "bsd", "(original|4 clause|four clause) bsd license|bsd 4 clause( license)?"),
    ("bsd", "bsd", "bsd( style)? license"),
    ("bsl-1.0", "boost", "boost software license( v| version)?( ?1)?( 0)?"),
    ("busl-1.1", "business", "business source license( 1 1)?"),
    ("cc0-1.0", "cc0", "cc0( license)?( 1 0)?( universal)?"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial( [1-4] [05])?( international| unported)?( license)?"),
    ("cc-by-nc-nd", "noderivatives", "creative commons attribution noncommercial noderivatives( [1-4] [05])?( international)?( license)?"),
    ("cc-by-nc-sa", "noncommercial", "creative commons attribution noncommercial sharealike( [1-4] [05])?( international)?( license)?"),
    ("cc-by-nd", "noderivatives", "creative commons attribution noderivatives( [1-4] [05])?( international)?( license)?"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike( [1-4] [05])?( international| unported)?( license)?"),
    ("cc-by", "creative", "creative commons attribution( [1-4] [05])?( international| unported)?( license)?"),
    ("cddl-1.0", "cddl", "common development and distribution license( 1 0)? cddl|cddl( license)?( 1 0)?"),
    ("cecill-2.1", "cecill", "cecill( free software)?( license)?( v| version)?( ?2 1)?"),
    ("clear-bsd", "bsd", "clear bsd license"),
    ("cpal-1.0", "attribution", "common public attribution license( 1 0)?"),
    ("cpl-1.0", "common", "common public license( v| version)?( ?1)?( 0)?"),
    ("ecl-2.0", "educational", "educational community license( v| version)?( ?2)?( 0)?"),
    ("efl-2.0", "eiffel", "eiffel forum license( v| version)?( ?2)?"),
    ("epl-1.0", "eclipse", "eclipse public license (v|version )?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license( v| version)?( ?2)?( 0)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e( v| version)?( ?1 2)?"),
    ("fair", "fair", "fair license"),
    ("fdl-1.3", "documentation", "(gnu )?free documentation license( v| version)?( ?1 [123])?"),
    ("ftl", "freetype", "freetype (project )?license"),
    ("gpl-1.0", "general", "(gnu )?general public license (v|version )?1( 0)?"),
    ("gpl-2.0", "general", "(gnu )?general public license (v|version )?2( 0)?"),
    ("gpl-3.0", "general", "(gnu )?general public license (v|version )?3( 0)?"),
    ("gpl", "general", "(gnu )?general public license"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("icu", "icu", "icu license"),
    ("ijg", "jpeg", "independent jpeg group license"),
    ("imagemagick", "imagemagick", "imagemagick license"),
    ("intel", "intel", "intel open source license"),
    ("ipl-1.0", "ibm", "ibm public license( v| version)?( ?1)?( 0)?"),
    ("isc", "isc", "isc license"),
    ("jasper-2.0", "jasper", "jasper license( 2 0)?"),
    ("json", "json", "json license"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public license (v|version )?2 1"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public license (v|version )?3( 0)?"),
    ("lgpl", "lesser", "(gnu )?lesser general public license"),
    ("lgpl-2.0", "library", "(gnu )?library general public license( v| version)?( ?2)?( 0)?"),
    ("libpng", "libpng", "(zlib )?libpng license"),
    ("lpl-1.02", "lucent", "lucent public license( v| version)?( ?1 02)?"),
    ("lppl-1.3c", "latex", "latex project public license( v| version)?( ?1 3c?)?"),
    ("miros", "miros", "miros licen[cs]e"),
    ("mit-0", "mit", "mit no attribution( license)?|mit 0 license"),
    ("mit", "mit", "mit( style)? license"),
    ("motosoto", "motosoto", "motosoto (open source )?license"),
    ("mpl-1.1", "mozilla", "mozilla public license (v|version )?1 [01]"),
    ("mpl-2.0", "mozilla", "mozilla public license( v| version)?( ?2)?( 0)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("multics", "multics", "multics license"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software license( v| version)?( ?2)?"),
    ("nasa-1.3", "nasa", "nasa open source agreement( 1 3)?"),
    ("naumen", "naumen", "naumen public license"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa open source license"),
    ("nokia", "nokia", "nokia open source license"),
    ("nposl-3.0", "profit", "non profit open software license( 3 0)?"),
    ("npl-1.1", "netscape", "netscape public license( v| version)?( ?1 [01])?"),
    ("ntp", "ntp", "ntp license"),
    ("oclc-2.0", "oclc", "oclc research public license( 2 0)?"),
    ("odbl-1.0", "database", "open data(base| commons open database) license( v| version)?( ?1 0)?"),
    ("odc-by-1.0", "commons", "open data commons attribution license( v| version)?( ?1 0)?"),
    ("ofl-1.1", "font", "(sil )?open font license( v| version)?( ?1 1)?"),
    ("ogl-uk-3.0", "government", "open government licen[cs]e( v| version)?( ?3)?( 0)?"),
    ("openldap", "openldap", "openldap public license"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "open", "open software license( v| version)?( ?3)?( 0)?"),
    ("pddl-1.0", "dedication", "public domain dedication and license( 1 0)?"),
    ("php-3.01", "php", "php license( v| version)?( ?3)?( 01?)?"),
    ("polyform", "polyform", "polyform (noncommercial|shield|strict|perimeter|small business) license( 1 0 0)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf-2.0", "python", "python software foundation license( v| version)?( ?2)?"),
    ("public-domain", "domain", "(released into|dedicated to|placed in|in) the public domain"),
    ("qpl-1.0", "qpl", "q public license qpl|qpl license"),
    ("rpl-1.5", "reciprocal", "reciprocal public license( v| version)?( ?1 5)?"),
    ("rpsl-1.0", "realnetworks", "realnetworks public source license"),
    ("rscpl", "ricoh", "ricoh source code public license"),
    ("ruby", "ruby", "ruby license"),
    ("simpl-2.0", "simple", "simple public license( 2 0)?"),
    ("sissl", "sun", "sun industry standards source license"),
    ("sleepycat", "sleepycat", "sleepycat license"),
    ("spl-1.0", "sun", "sun public license( v| version)?( ?1 0)?"),
    ("sspl-1.0", "server", "server side public license( v| version)?( ?1)?"),
    ("unicode", "unicode", "unicode (data files and software )?license"),
    ("unlicense", "unlicense", "(the )?unlicense"),
    ("upl-1.0", "permissive", "universal permissive license( v| version)?( ?1 0)?"),
    ("vim", "vim", "vim license"),
    ("vsl-1.0", "vovida", "vovida software license"),
    ("w3c", "w3c", "w3c software( notice and)? license"),
    ("watcom-1.0", "watcom", "sybase open watcom public license"),
    ("wtfpl", "wtfpl", "wtfpl( license)?"),
    ("x11", "x11", "x11 license"),
    ("xnet", "net", "x net license"),
    ("zlib", "zlib", "zlib license"),
    ("zpl-2.1", "zope", "zope public license( v| version)?( ?2)?( [01])?"),
]
# Short names in the same form.  Their SPDX tags are those of the list above.
_CC = "(cc|creativecommons org licenses) {}( [1-4] [05])?( international| unported)?( license)?"
_VERSION = "( ?v ?| version | )?"
SHORT_NAMES = [
    *((f"cc-{terms.replace(' ', '-')}", f" {terms} ", _CC.format(terms)) for terms in ("by", "by nc", "by nc nd", "by nc sa", "by nd", "by sa")),
    ("agpl-3.0", "agpl", f"(gnu )?agpl( license)?({_VERSION}3( 0)?)?( license)?"),
    ("gpl-1.0", "gpl", f"(gnu )?gpl( license)?{_VERSION}1( 0)?( license)?"),
    ("gpl-2.0", "gpl", f"(gnu )?gpl( license)?{_VERSION}2( 0)?( license)?"),
    ("gpl-3.0", "gpl", f"(gnu )?gpl( license)?{_VERSION}3( 0)?( license)?"),
    ("gpl", "gpl", "(gnu )?gpl( license)?"),
    ("lgpl-2.0", "lgpl", f"(gnu )?lgpl( license)?{_VERSION}2( 0)?( license)?"),
    ("lgpl-2.1", "lgpl", f"(gnu )?lgpl( license)?{_VERSION}2 1( license)?"),
    ("lgpl-3.0", "lgpl", f"(gnu )?lgpl( license)?{_VERSION}3( 0)?( license)?"),
    ("lgpl", "lgpl", "(gnu )?lgpl( license)?"),
    ("psf-2.0", "psf", "psf license"),
]
# Names that mean a license only after a grant.
_APACHE = f"apache{_VERSION}2( 0)?"
_EITHER = f"mit (or|and) {_APACHE}|{_APACHE} (or|and) mit"
GRANTED_NAMES = [
    ("apache-2.0", "apache", f"{_EITHER}|{_APACHE}"),
    ("bsd", "bsd", "bsd"),
    ("epl-2.0", "epl", f"epl{_VERSION}2( 0)?"),
    ("isc", "isc", "isc"),
    ("mit", "mit", f"{_EITHER}|mit(?! press )"),
    ("mpl-2.0", "mpl", f"mpl{_VERSION}2( 0)?"),
    ("zlib", "zlib", "zlib"),
]
# Sentences of license texts and notices, which need not name their license.
# Gaps reach over the clauses between two sentences, but not into a next text.
_MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_BSD = "redistribution and use in source and binary forms"
_BSD_TERMS = f"{_BSD} with or without modification are permitted provided that the following conditions are met"
_ISC = "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
_DEFINITION = "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document"
_AS_IS = "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"
_ENDORSE = "endorse or promote products derived from this software"
_PUBLISHED = "general public license as published by the free software foundation( inc)? (either )?version"
TEXTS = [
    ("0bsd", "for any purpose", f"{_ISC} the software is provided as is"),
    ("agpl-3.0", "affero", f"(gnu )?affero {_PUBLISHED} 3( 0)? of the license"),
    ("apache-1.1", "redistribution", f"{_BSD_TERMS} .{{0,500}}?the end user documentation included with the redistribution"),
    ("apache-2.0", "reproduction", _DEFINITION),
    ("apache-2.0", "applicable law", _AS_IS),
    ("bsd", "redistribution", _BSD),
    ("bsd-2-clause", "redistribution", f"{_BSD_TERMS} .{{0,400}}?provided with the distribution this software is provided"),
    ("bsd-3-clause", "redistribution", f"{_BSD_TERMS} .{{0,500}}?(neither the names? of|the names? of) .{{0,300}}?{_ENDORSE}"),
    ("bsd-4-clause", "redistribution",
     f"{_BSD_TERMS} .{{0,500}}?all advertising materials mentioning features or use of this software must display( .{{0,600}}?{_ENDORSE} without)?"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("clear-bsd", "redistribution", f"{_BSD} with or without modification are permitted subject to the limitations in the disclaimer"),
    ("ecl-2.0", "educational", f"educational community license .{{0,600}}?({_DEFINITION}|{_AS_IS})"),
    ("gpl-1.0", "as published", f"(gnu )?{_PUBLISHED} 1( 0)? of the license"),
    ("gpl-2.0", "as published", f"(gnu )?{_PUBLISHED} 2( 0)? of the license"),
    ("gpl-3.0", "as published", f"(gnu )?{_PUBLISHED} 3( 0)? of the license"),
    ("isc", "for any purpose", _ISC),
    ("lgpl-2.0", "library", f"(gnu )?library {_PUBLISHED} 2( 0)? of the license"),
    ("lgpl-2.1", "lesser", f"(gnu )?lesser {_PUBLISHED} 2 1 of the license"),
    ("lgpl-3.0", "lesser", f"(gnu )?lesser {_PUBLISHED} 3( 0)? of the license"),
    ("mit", "hereby granted", _MIT),
    ("mit-0", "hereby granted", f"{_MIT} .{{0,400}}?is furnished to do so the software is provided as is"),
    ("json", "not evil", f"{_MIT} .{{0,700}}?the software shall be used for good not evil"),
    ("ncsa", "hereby granted", f"{_MIT} and associated documentation files the software to deal with the software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "freely", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
]
# Rank, score and frame of the rules that each name or text gives; the lowest rank wins.
FORMS = [
    (1, 1.0, "spdx license identifier {tag}"),
    (2, 0.95, "({name})"),
    (3, 0.9, "(licen[cs]ed|released|distributed|published|available|provided) under( the)?( terms of( the)?)?( conditions of( the)?)? ({name})"),
    (4, 0.6, "({name})"),
]
PHRASE_SCORE = 0.5
# Every text that a rule matches contains one of these.
_NOTICE = (
    r"licen[cs]|spdx|public domain|creative commons|cc0|cddl|cecill|wtfpl|bsd [234] clause|permission notice|nasa open"
    r"| cc by|gpl|mit no attribution|(released|distributed|published|available|provided) under"
    r"|hereby granted|permission is granted|redistribution and use|unencumbered"
)
_SPAN = "array<struct<first:int,beyond:int,rank:int,score:double,label:string>>"


def rules() -> list[tuple[str, str, int, float, str]]:
    """(keyword, pattern, rank, score, label) of every rule, in order."""
    found = []
    names = {1: LICENSES, 2: TEXTS, 3: LICENSES + SHORT_NAMES + GRANTED_NAMES, 4: LICENSES + SHORT_NAMES}
    for rank, score, frame in FORMS:
        for label, keyword, name in names[rank]:
            tag = label.replace(".", " ").replace("-", " ")
            pattern = frame.format(tag=tag, name=name)
            found.append((f" {tag} " if rank == 1 else keyword, f"(?<= ){pattern}(?= )", rank, score, label))
    return found


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column) -> Column:
    """Spans of all rules whose keyword occurs in ``words``."""
    table = F.array(*(
        F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(r).alias("rank"), F.lit(s).alias("score"), F.lit(n).alias("label"))
        for k, p, r, s, n in rules()
    ))

    def spans(rule: Column) -> Column:
        # The text between the matches and the matches themselves give each match's place.
        pairs = F.zip_with(
            F.split(words, rule["pattern"], -1), F.regexp_extract_all(words, rule["pattern"], F.lit(0)),
            lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")),
        )
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            first, beyond = state["at"] + pair["gap"], state["at"] + pair["gap"] + pair["size"]
            span = F.struct(first.alias("first"), beyond.alias("beyond"), rule["rank"].alias("rank"), rule["score"].alias("score"),
                            rule["label"].alias("label"))
            return F.struct(beyond.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.filter(pairs, lambda p: p["size"].isNotNull()), start, step, lambda state: state["spans"])

    return F.flatten(F.transform(F.filter(table, lambda rule: F.contains(words, rule["keyword"])), spans))


def _unsuppressed(spans: Column) -> Column:
    """Spans that lie in no other span of a better rank, or of the same rank and greater length."""

    def inside(span: Column, other: Column) -> Column:
        better = (other["rank"] < span["rank"]) | (
            (other["rank"] == span["rank"]) & (other["beyond"] - other["first"] > span["beyond"] - span["first"]))
        return (other["first"] <= span["first"]) & (other["beyond"] >= span["beyond"]) & better

    return F.filter(spans, lambda span: ~F.exists(spans, lambda other: inside(span, other)))


def find_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and labels of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word
    and last_word (first and last such place, in words from 0, or null),
    base_labels and labels (sorted and comma-joined; the latter also those of
    the rules) and score (0 for no notice, 1 for an SPDX tag).  A null text
    counts as empty.
    """
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), separators, " "))
    docs = docs.select("doc_id", F.when(plain != "", F.concat(F.lit(" "), plain, F.lit(" "))).otherwise("").alias("words"))
    words, parts = F.col("words"), {}
    for phrase in PHRASES:
        parts[phrase] = F.when(F.contains(words, F.lit(f" {phrase} ")), F.split(words, f" (?={phrase} )", -1))
    docs = docs.select(
        "doc_id", "words", F.greatest(_spaces(words) - 1, F.lit(0)).cast("long").alias("n_words"),
        *(p.alias(label) for p, label in zip(parts.values(), PHRASES.values())),
        F.when(words.rlike(_NOTICE), _detections(words)).otherwise(F.array().cast(_SPAN)).alias("spans"),
    ).withColumn("spans", _unsuppressed(F.col("spans")))
    labels = list(PHRASES.values())
    base = F.filter(F.array(*(F.when(F.col(n).isNotNull(), n) for n in labels)), lambda x: x.isNotNull())
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    first = [_spaces(F.col(n)[0]) for n in labels]
    last = [F.col("n_words") - _spaces(F.element_at(n, -1)) for n in labels]
    return docs.select(
        "doc_id", "n_words",
        sum((F.coalesce(F.when(F.col(n).isNotNull(), F.size(n) - 1), F.lit(0)) for n in labels), F.lit(0)).cast("long").alias("n_base"),
        F.least(*first).cast("long").alias("first_word"), F.greatest(*last).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.transform("spans", lambda s: s["label"]))).alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)),
                   F.when(F.size(base) > 0, PHRASE_SCORE).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents, one row per document row."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
