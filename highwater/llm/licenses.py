"""License scan: ordered signature patterns over the words of each text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.shared import read_input

#: Anything but ASCII letters and digits and non-ASCII characters, once A-Z are lower case.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases whose places are always counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

CLAUSES = "(?:[0-4]|one|two|three|four)"
BSD_KINDS = "(?:new|old|original|modified|simplified|revised)"
#: Named licenses: label, pattern of the name, a word that every match holds, versions.
NAMED = [
    ("agpl", r"(?:gnu )?affero general public licen[cs]e", "affero", "1.0 3.0 3"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", "general public", "2.0 2.1 3.0 2 3"),
    ("gpl", r"(?:gnu )?general public licen[cs]e", "general public", "1.0 2.0 3.0 1 2 3"),
    ("gfdl", r"(?:gnu )?free documentation licen[cs]e", "documentation", "1.1 1.2 1.3"),
    ("apache", r"apache (?:software )?licen[cs]e", "apache", "1.0 1.1 2.0 2"),
    ("mpl", r"mozilla public licen[cs]e", "mozilla", "1.0 1.1 2.0"),
    ("epl", r"eclipse public licen[cs]e", "eclipse", "1.0 2.0"),
    ("eupl", r"european union public licen[cs]e", "european union", "1.0 1.1 1.2"),
    ("cddl", r"common development and distribution licen[cs]e", "distribution", "1.0 1.1"),
    ("cpl", r"common public licen[cs]e", "common public", "1.0"),
    ("artistic", r"artistic licen[cs]e", "artistic", "1.0 2.0"),
    ("osl", r"open software licen[cs]e", "open software", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", r"academic free licen[cs]e", "academic free", "1.1 1.2 2.0 2.1 3.0"),
    ("ofl", r"(?:sil )?open font licen[cs]e", "open font", "1.0 1.1"),
    ("odbl", r"open database licen[cs]e", "open database", "1.0"),
    ("boost", r"boost software licen[cs]e", "boost", "1.0"),
    ("psf", r"python software foundation licen[cs]e", "python", "2.0 2"),
    ("php", r"php licen[cs]e", "php", "3.0 3.01"),
    ("zpl", r"zope public licen[cs]e", "zope", "1.1 2.0 2.1"),
    ("cecill", r"cecill(?: free software)? licen[cs]e", "cecill", "1.0 1.1 2.0 2.1"),
    ("lppl", r"latex project public licen[cs]e", "latex", "1.0 1.1 1.2 1.3"),
    ("ms-pl", r"microsoft public licen[cs]e", "microsoft", ""),
    ("ms-rl", r"microsoft reciprocal licen[cs]e", "microsoft", ""),
    ("mit", r"(?:mit|expat|x11) licen[cs]e", "licen", ""),
    ("isc", r"isc licen[cs]e", "isc", ""),
    ("zlib", r"zlib(?: libpng)? licen[cs]e", "zlib", ""),
    ("bsd", rf"(?:{CLAUSES} clause |{BSD_KINDS} )?bsd(?: {CLAUSES} clause)?(?: {BSD_KINDS}(?: or {BSD_KINDS})?)?(?: style)? licen[cs]e", "bsd", ""),
    ("ncsa", r"university of illinois ncsa open source licen[cs]e", "ncsa", ""),
    ("wtfpl", r"do what the fuck you want to public licen[cs]e", "public licen", "1 2"),
    ("unlicense", r"unlicense", "unlicense", ""),
]
#: SPDX identifiers, as words without the version, of licenses whose label is not their identifier.
SPDX = {
    "boost": "bsl", "psf": "(?:psf|python)", "cecill": "cecill(?: [bc])?", "mit": "(?:mit(?: 0)?|x11)",
    "zlib": "(?:zlib(?: acknowledgement)?|libpng)", "bsd": "(?:0bsd|bsd [1-4] clause)",
}
#: What stands before an identifier: the tag, or the end of another identifier and an operator.
SPDX_START = "(?:spdx license identifier|(?:[0-9]{1,2}[a-z]?|only|later|clause|exception|0bsd|isc|mit|ms [pr]l|ncsa|unlicense|wtfpl|x11|zlib) (?:or|and))"
#: Creative Commons terms: short form and the words of the full name.
CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
#: Sentences of license texts and notices: label, pattern, a word that every match holds.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy(?: of this software)?", "hereby granted"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission to use"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("zlib", r"altered source versions must be plainly marked as such", "plainly marked"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in|in ?to|to) the public domain", "public domain"),
    ("cc0", r"cc0(?: 1 0)?(?: universal)?", "cc0"),
    ("cc0", r"creative commons zero", "creative commons"),
    ("gpl", r"you can redistribute it and or modify it under the terms of the gnu", "redistribute"),
    ("no-warranty", r"the software is provided as is without warranty of any kind", "warranty"),
    ("reserved", r"no part of this (?:publication|book|work) may be reproduced", "reproduced"),
    ("reserved", r"(?:some|all) rights reserved", "rights reserved"),
    ("copyright", r"copyright (?:c )?(?:19|20)[0-9][0-9]", "copyright"),
    ("terms", r"(?:licensed|released|distributed) under the (?:terms|licen[cs]e)", " under the "),
]
#: Stand for the blank after a word that a stronger rule has matched, and after the last word of that match; no word holds them.
COVERED, END = "\x01", "\x02"
#: How sure a detection of each rank is.
SURE = {1: 1.0, 2: 0.9, 3: 0.6}


class Signature(NamedTuple):
    rank: int
    label: str
    keyword: str
    pattern: str


def signatures() -> list[Signature]:
    """All rules, strongest first: identifiers and full names with a version, then sentences, then bare names.

    Each named license gives one rule per version and one without, for its name
    and for its SPDX identifier; within a rank the order of the tables holds.
    """
    rules = []
    for label, name, keyword, versions in NAMED:
        identifier = SPDX.get(label, label.replace("-", " "))
        for v in sorted(versions.split(), key=len, reverse=True):
            number = v.replace(".", " ")
            rules.append(Signature(1, f"{label}-{v}", keyword, f"{name}(?: version| v)? (?:v)?{number}"))
            rules.append(Signature(1, f"{label}-{v}", "spdx", f"{SPDX_START} {identifier} {number}[a-z]?"))
        rules.append(Signature(2, label, "spdx", f"{SPDX_START} {identifier}"))
        rules.append(Signature(2, label, keyword, name))
    for short, full in sorted(CC_TERMS.items(), key=lambda x: len(x[0]), reverse=True):
        words = short.replace("-", " ")
        for v in CC_VERSIONS.split():
            number = v.replace(".", " ")
            rules.append(Signature(1, f"cc-{short}-{v}", " cc ", f"cc {words} {number}"))
            rules.append(Signature(1, f"cc-{short}-{v}", "creative commons", f"creative commons {full}(?: licen[cs]e)? {number}"))
        rules.append(Signature(2, f"cc-{short}", " cc ", f"cc {words}"))
        rules.append(Signature(2, f"cc-{short}", "creative commons", f"creative commons {full}"))
    rules += [Signature(3, label, keyword, pattern) for label, pattern, keyword in SENTENCES]
    return sorted(rules, key=lambda r: r.rank)


def plain_words(text: Column) -> Column:
    """``text`` as lower-case words with one space before, between and after them; one space if none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), BREAK, " ")


def _detections(words: Column, rules: list[Signature]) -> Column:
    """Labels and best certainty of the rules that match, strongest rules first.

    The blank after each word of a match becomes a ``COVERED`` mark, the last one
    an ``END``. A weaker match counts if it holds a word without a mark, or an
    ``END`` before its last word: one inside a single stronger match (a bare name
    in a versioned name) is suppressed, one that overlaps it in part or lies
    across two of them is not.
    """
    gap = f"[ {COVERED}{END}]"
    table = F.array(*[
        F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(f"(?<={gap})(?:{r.pattern.replace(' ', gap)}){gap}").alias("pattern"), F.lit(SURE[r.rank]).alias("sure"))
        for r in rules
    ])
    start = F.struct(words.alias("text"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure"))

    def apply(state: Column, rule: Column) -> Column:
        # The matches are found once, as the only element of an array, and read by the inner function.
        found = F.array(F.regexp_extract_all(state["text"], rule["pattern"], F.lit(0)))

        def take(matches: Column) -> Column:
            between = F.split(state["text"], rule["pattern"])
            marked = F.transform(matches, lambda m: F.concat(F.translate(m.substr(F.lit(1), F.length(m) - 1), " " + END, 2 * COVERED), F.lit(END)))
            taken = F.struct(
                F.array_join(F.flatten(F.zip_with(between, marked, lambda a, m: F.array(a, F.coalesce(m, F.lit(""))))), "").alias("text"),
                F.array_union(state["labels"], F.array(rule["label"])).alias("labels"),
                F.greatest(state["sure"], rule["sure"]).alias("sure"),
            )
            return F.when(F.exists(matches, lambda m: m.rlike(f" |{END}.")), taken).otherwise(state)

        return F.when(words.contains(rule["keyword"]), F.transform(found, take)[0]).otherwise(state)

    return F.aggregate(table, start, apply)


def license_labels(docs: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """License phrases and labels of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_words``: words of the text. ``n_base``, ``first_word``, ``last_word``
    and ``base_labels``: how often the ``PHRASES`` stand in the text, the first
    and last word where one starts, and their labels. ``labels`` adds those of
    the signature ``rules`` (strongest first; the standard ones by default), ``score`` is the certainty of the best one. Rules run
    only on texts that hold one of their keywords. A NULL or empty text has no
    words, no labels and score 0; repeated rows are each scanned. An empty table
    gives no rows.
    """
    rules = signatures() if rules is None else rules
    keywords = sorted({r.keyword for r in rules})
    keywords = [k for k in keywords if not any(o != k and o in k for o in keywords)]
    words = F.col("_words")
    rows = docs.select("doc_id", plain_words(F.col("text")).alias("_words"))
    holds = {label: words.contains(f" {phrase} ") for phrase, label in PHRASES.items()}
    any_base = holds["cc-by"] | holds["gpl"] | holds["reserved"]
    gate = F.lit(False)
    for k in keywords:
        gate = gate | words.contains(k)
    none = F.array().cast("array<string>")
    nothing = F.struct(F.lit("").alias("text"), none.alias("labels"), F.lit(0.0).alias("sure"))
    rows = rows.select(
        "doc_id",
        (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        F.array_compact(F.array(*[F.when(h, F.lit(label)) for label, h in holds.items()])).alias("_base"),
        F.when(any_base, F.split(F.trim(words), " ")).otherwise(none).alias("_list"),
        F.when(gate, _detections(words, rules)).otherwise(nothing).alias("_found"),
    )

    def begins(word: Column, i: Column) -> Column:
        at = F.lit(False)
        for phrase in PHRASES:
            first, *rest = phrase.split(" ")
            here = word == first
            for k, w in enumerate(rest, 1):
                here = here & (F.get("_list", i + k) == w)
            at = at | F.coalesce(here, F.lit(False))
        return F.when(at, i)

    rows = rows.withColumn("_starts", F.array_compact(F.transform("_list", begins)))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id",
        "n_words",
        F.size("_starts").cast("long").alias("n_base"),
        F.array_min("_starts").cast("long").alias("first_word"),
        F.array_max("_starts").cast("long").alias("last_word"),
        joined(F.col("_base")).alias("base_labels"),
        joined(F.concat("_base", "_found.labels")).alias("labels"),
        F.greatest(F.col("_found.sure"), F.when(F.size("_base") > 0, F.lit(SURE[3])).otherwise(F.lit(0.0))).alias("score"),
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(read_input(spark, tables_dir, "documents"))
