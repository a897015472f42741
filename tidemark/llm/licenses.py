"""Licence labels for documents, by phrases and by an exact set-similarity join.

The join finds every text block that holds at least the share ``threshold`` of a licence
template's distinct words.  A block is a sentence, which may run over several lines but not over a
blank one; long sentences are cut into blocks that overlap by the longest template.  Words are
ordered by how few documents of the corpus use them:

* Prefix filter: a block that shares ``k`` of a template's ``n`` words shares one of its
  ``n - k + 1`` rarest, so only blocks with such a word are looked at.
* Length filter: the block must have at least ``k`` template words at all.
* Positional filter: where a shared word stands in both orders bounds what can still follow.

What passes is compared in full, so the result is exact.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.llm.columns import text_or_empty

#: A word of a lower-cased text: letters a-z, digits and everything outside ASCII.
TOKEN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

#: Phrases that name a licence wherever they stand, with their label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Where a sentence ends: at a full stop, but not that of "v. 2", or at a blank line.
SENTENCE_END = r"\n[\x20\t\r]*\n|(?<!\b[a-z])[.!?]\s"

#: Usual licence notices, with their label.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def fold(text: Column) -> Column:
    """Lower case, without letting the Kelvin sign become an ASCII k."""
    return F.lower(F.replace(text, F.lit("K"), F.lit("ĸ")))


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _phrase_starts(words: Column, phrase: str) -> Column:
    first, *rest = phrase.split()
    here = lambda i: F.forall(
        F.array(*[F.struct(F.lit(k).alias("k"), F.lit(w).alias("w")) for k, w in enumerate(rest, 1)]),
        lambda r: F.coalesce(F.get(words, i + r["k"]) == r["w"], F.lit(False)),
    )
    found = F.transform(words, lambda w, i: F.when(w == first, F.when(here(i), i)))
    return F.when(F.array_contains(words, first), F.array_compact(found)).otherwise(F.array().cast("array<int>"))


def phrase_places(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, ``text_key``, ``n_words`` and ``places`` (label, start in words) of every document."""
    words = docs.select(*keep, F.xxhash64(text_or_empty(text)).alias("text_key"), tokens(fold(text_or_empty(text))).alias("words"))
    labelled = lambda phrase, label: F.transform(_phrase_starts(F.col("words"), phrase), lambda i: F.struct(F.lit(label).alias("label"), i.alias("start")))
    places = F.concat(*[labelled(phrase, label) for phrase, label in PHRASES.items()])
    return words.select(*keep, "text_key", F.size("words").cast("long").alias("n_words"), places.alias("places"))


def template_matches(
    spark: SparkSession,
    docs: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    templates: dict[str, str] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Every match: ``doc``, ``text_key``, ``sentence`` and ``block`` (their numbers), ``label``, ``overlap`` and ``containment``.

    ``shared`` are the shared words, by number.  A notice where two blocks overlap is found in both.  Rows equal in id and text give their matches once for each row.  Null and empty texts
    have none.
    """
    templates = TEMPLATES if templates is None else templates
    sets = {t: sorted(set(t.split())) for t in templates}
    vocabulary = sorted({w for s in sets.values() for w in s})
    body = fold(text_or_empty(text))

    # one row for each template word: its number of documents
    used = docs.select(F.explode(F.array_intersect(tokens(body), _strings(vocabulary))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in used.collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}

    index = []
    for number, (template, label) in enumerate(templates.items()):
        ranks = sorted(rank[w] for w in sets[template])
        needed = math.ceil(threshold * len(ranks) - 1e-9)
        index += [(r, i, number, label, ranks, needed) for i, r in enumerate(ranks[: len(ranks) - needed + 1])]
    index = spark.createDataFrame(index, "word int, place int, template int, label string, ranks array<int>, needed int")
    # a text without a rare word of any template drops out before it is cut into blocks
    rare = sorted({order[r["word"]] for r in index.select("word").distinct().collect()} & set(frequency))
    holds = lambda part: reduce(Column.__or__, [part.contains(w) for w in rare], F.lit(False))
    sentences = (
        docs.select(F.col(doc).alias("doc"), F.xxhash64(text_or_empty(text)).alias("text_key"), body.alias("body"))
        .filter(holds(F.col("body")))
        .select("doc", "text_key", F.posexplode(F.split("body", SENTENCE_END, -1)).alias("sentence", "part"))
        .filter(holds(F.col("part")))
        .select("doc", "text_key", "sentence", tokens(F.col("part")).alias("words"))
    )
    step = max(len(t.split()) for t in templates)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.size("words") / step).cast("int") - 2, F.lit(0)))
    blocks = sentences.select("doc", "text_key", "sentence", F.posexplode(F.transform(starts, lambda i: F.slice("words", i * step + 1, 2 * step))).alias("block", "words"))
    numbers = F.transform(F.array_intersect("words", _strings(order)), lambda w: F.array_position(_strings(order), w).cast("int") - 1)
    place = ["doc", "text_key", "sentence", "block"]
    words = blocks.select(*place, F.sort_array(numbers).alias("own")).select(*place, "own", F.posexplode("own").alias("at", "word"))
    reachable = 1 + F.least(F.size("ranks") - 1 - F.col("place"), F.size("own") - 1 - F.col("at")) + F.least("place", "at")
    joined = words.join(index, "word").filter((F.size("own") >= F.col("needed")) & (reachable >= F.col("needed")))
    shared = F.array_intersect("own", "ranks")
    first_shared = F.array_min(shared) == F.col("word")  # one row for each pair
    return joined.filter(first_shared & (F.size(shared) >= F.col("needed"))).select(
        F.col("doc").alias(doc), *place[1:], "label", F.size(shared).alias("overlap"), (F.size(shared) / F.size("ranks")).alias("containment"), shared.alias("shared")
    )


def longest_matches(matches: DataFrame, doc: str) -> DataFrame:
    """``matches`` without those whose shared words all belong to a better one in the same or the next block.

    A match is better if it shares more words, or as many of a shorter template.
    """
    match = F.struct("overlap", "containment", "label", "shared")
    blocks = matches.groupBy(doc, "text_key", "sentence", "block").agg(F.collect_set(match).alias("own"))
    nearby = W.partitionBy(doc, "text_key", "sentence").orderBy("block").rangeBetween(-1, 1)
    around = blocks.withColumn("around", F.flatten(F.collect_list("own").over(nearby)))

    def best(m: Column) -> Column:
        better = lambda o: (o["overlap"] > m["overlap"]) | ((o["overlap"] == m["overlap"]) & (o["containment"] > m["containment"]))
        return ~F.exists("around", lambda o: better(o) & (F.size(F.array_except(m["shared"], o["shared"])) == 0))

    return around.select(doc, "text_key", F.explode(F.filter("own", best)).alias("m")).select(doc, "text_key", "m.*")


def scan_licenses(spark: SparkSession, docs: DataFrame, doc: str = "doc_id", text: str = "text", threshold: float = 0.85) -> DataFrame:
    """One row for each row of ``docs``: ``doc``, ``n_words``, ``places``, ``matched`` and ``score``.

    ``places`` are the phrases with their labels, ``matched`` the labels of similar templates.  A
    notice is not also taken for the shorter ones it contains, but different notices in one
    sentence all count.
    ``score`` is the highest containment of a template, 1 where a phrase stands, else 0.
    """
    found = (
        longest_matches(template_matches(spark, docs, doc, text, threshold=threshold), doc)
        .groupBy(F.col(doc).alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.sort_array(F.collect_set("label")).alias("matched"), F.max("containment").alias("containment"))
    )
    base = phrase_places(docs, text, (doc,))
    joined = base.join(found, F.col(doc).eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select(
        doc,
        "n_words",
        "places",
        F.coalesce("matched", F.array().cast("array<string>")).alias("matched"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
