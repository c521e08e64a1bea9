"""Licence notices found by a positional index of rare words.

Each template is indexed by its rarest words, by document frequency in the scanned texts, with their places in the
template.  Where a text holds the rarest one, the place of the others must agree relative to it; then the
template's key phrase is verified word by word.  Everything runs on built-in functions, without a shuffle of texts.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes between words: all ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice: ``text`` in lower case, with the ``key`` phrase in it that must stand word by word.

    Other words may differ where at least ``share`` of the text's words agree.  ``basic`` marks plain phrases,
    which are counted and located.
    """

    label: str
    text: str
    key: str
    share: float = 0.6
    basic: bool = False


def phrase(text: str, label: str) -> Template:
    return Template(label, text, text, 1.0, True)


def name(label: str, text: str) -> Template:
    """A short name, all words of which must stand."""
    return Template(label, text, text, 1.0)


PHRASES = (
    phrase("gnu general public license", "gpl"),
    phrase("apache license", "apache"),
    phrase("cc by", "cc-by"),
    phrase("mit license", "mit"),
)
NOTICES = (
    Template("gpl-3.0", "gnu general public license version 3", "license version 3"),
    Template("gpl-2.0", "gnu general public license version 2", "license version 2"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("apache-2.0", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Template("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission", "endorse or promote products derived from"),
)
#: Versions as they are spelled in names of licences.
NAMES = (
    name("gpl-3.0", "general public license v3"),
    name("gpl-2.0", "general public license v2"),
    name("gpl-3.0", "gplv3"),
    name("gpl-2.0", "gplv2"),
    name("gpl-3.0", "gpl v3"),
    name("gpl-2.0", "gpl v2"),
    name("lgpl", "lgplv3"),
    name("agpl", "agplv3"),
    name("mpl-2.0", "mozilla public license 2 0"),
    name("mpl-2.0", "mozilla public license version 2 0"),
)
#: Identifiers of the SPDX licence list, as words, with their labels.
SPDX_NAMES = {
    "gpl 2 0": "gpl-2.0", "gpl 3 0": "gpl-3.0", "lgpl": "lgpl", "agpl": "agpl", "apache 2 0": "apache-2.0", "mpl 2 0": "mpl-2.0", "mit": "mit",
    "bsd": "bsd", "bsd 3 clause": "bsd-3-clause", "isc": "isc", "unlicense": "unlicense", "cc0": "cc0", "epl 2 0": "epl-2.0",
}
SPDX_LINES = tuple(name(label, f"spdx license identifier {words}") for words, label in SPDX_NAMES.items())


def _words(text: Column) -> Column:
    """Words as written; places count from 0."""
    return F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), BETWEEN_WORDS, " ")), " ")


def document_frequencies(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many of all texts each word of the (short) vocabulary occurs."""
    listed = F.array(*map(F.lit, vocabulary))
    met = texts.select(F.explode(F.array_intersect(F.split(F.lower("text"), BETWEEN_WORDS), listed)).alias("word"))
    return {r.word: r["count"] for r in met.groupBy("word").count().collect()}


def _index(templates: list[Template], frequency: dict[str, int], rare_words: int) -> dict[str, list[dict]]:
    """Rarest word of each template -> postings: the template's number, the word's place and the other rare places."""
    index: dict[str, list[dict]] = {}
    for number, template in enumerate(templates):
        words, key = template.text.split(), template.key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        order = sorted(range(at, at + len(key)), key=lambda i: (frequency.get(words[i], 0), i))
        first, others = order[0], order[1:rare_words]
        index.setdefault(words[first], []).append({
            "number": number, "place": first, "others": [{"place": i - first, "word": words[i]} for i in others],
            "key": key, "key_place": at - first, "words": words, "share": template.share})
    return index


INDEX_TYPE = (
    "map<string, array<struct<number: int, place: int, others: array<struct<place: int, word: string>>, "
    "key: array<string>, key_place: int, words: array<string>, share: double>>>"
)


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + NAMES + SPDX_LINES, id_col: str = "doc_id", text_col: str = "text",
    rare_words: int = 2,
) -> DataFrame:
    """Find licence notices in every whole text.

    Returns per row: the id column, n_words, ``spans`` (label, first word, basic, score: share of the template's
    words that agree) in text order, and ``score`` (the best span's, else 0).  Null and empty texts have no word;
    repeated rows are scanned each; other columns are ignored.  A-Z equal a-z, other letters only themselves.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    templates = list(templates)
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    index = _index(templates, document_frequencies(texts, vocabulary), rare_words)
    rare = F.array(*(F.lit(w) for w in sorted(index)))
    listed = F.from_json(F.lit(json.dumps(index)), INDEX_TYPE)
    small = lambda word: F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    word = lambda place: small(F.get("words", place))
    texts = texts.select("key", _words(F.col("text")).alias("words"))

    def hits(place: Column) -> Column:
        def agrees(post: Column) -> Column:
            near = F.forall(post["others"], lambda o: word(place + o["place"]) == o["word"])
            start = place + post["key_place"]
            exact = F.forall(F.sequence(F.lit(0), F.size(post["key"]) - 1), lambda i: word(start + i) == F.get(post["key"], i))
            return (start >= 0) & F.coalesce(near, F.lit(False)) & F.coalesce(exact, F.lit(False))

        def span(post: Column) -> Column:
            met = F.filter(F.sequence(F.lit(0), F.size(post["words"]) - 1), lambda i: word(place - post["place"] + i) == F.get(post["words"], i))
            return F.struct((place - post["place"]).cast("long").alias("first_word"), post["number"].alias("number"),
                            (F.size(met) / F.size(post["words"])).alias("score"), post["share"].alias("share"))

        return F.transform(F.filter(listed[word(place)], agrees), span)

    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(rare, F.lower(w)), i)), lambda i: i.isNotNull())
    texts = texts.select("key", "words", places.alias("places"))
    found = F.flatten(F.filter(F.transform("places", hits), lambda x: x.isNotNull()))
    found = F.array_sort(F.filter(found, lambda s: s["score"] >= s["share"]))
    texts = texts.select("key", F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"), found.alias("found"))
    labels, basic = (F.array(*map(F.lit, x)) for x in ([t.label for t in templates], [t.basic for t in templates]))
    spans = F.transform("found", lambda s: F.struct(
        F.get(labels, s["number"]).alias("label"), s["first_word"].alias("first_word"), F.get(basic, s["number"]).alias("basic"), s["score"].alias("score")))
    texts = texts.select("key", "n_words", spans.alias("spans"))
    return texts.select(F.col("key").alias(id_col), "n_words", "spans", F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
