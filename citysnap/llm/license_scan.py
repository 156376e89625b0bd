"""Licence notices in texts, found by diagonal voting.

A template is a phrase or notice with a label.  Every run of three words of a
text (two for a template of two words) is joined by its 64-bit hash to the
places where it stands in the templates.  A match at word ``p`` of the text
and word ``t`` of a template votes for the diagonal ``p - t``, the place where
the template would start.  Diagonals next to each other are merged, since a
word more or less in the text shifts the rest of the notice, and a span counts
when enough of the template's runs are found in it.

Words are longest runs of digits, letters and characters outside ASCII; A to Z
are lower-cased.  Everything is built from SQL functions and joins.  Votes are
keyed by the text's SHA-256, so copies of a text add nothing: they are merged
before the shuffle.  A null text counts as empty and has no spans; repeated
rows and null ids give a row each.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysnap.llm.columns import set_aside

#: What stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words in a run, and the share of a template's runs that a span must hold.
RUN, ENOUGH = 3, 0.7
#: A template of this many words allows one word more or less in the text, one of twice as many two.
WORDS_PER_SHIFT = 8
#: Columns that ``scan_licenses`` adds.
ADDED = ("n_words", "n_exact", "first_word", "last_word", "exact_labels", "labels", "score")


class Template(NamedTuple):
    """Words to look for.  ``exact`` marks a phrase of up to ``RUN`` words, of which every place is counted."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)

# The usual words of well-known licence notices.
NOTICES = (
    Template("mit", "released under the MIT License"),
    Template("mit", "licensed under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("apache-2.0", "licensed under the Apache License, Version 2.0"),
    Template("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("bsd", "licensed under the BSD License"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("gpl", "licensed under the GNU General Public License"),
    Template("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Template("agpl", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    text = F.coalesce(text, F.lit(""))
    # In a text of ASCII characters alone, lower() changes only A to Z.
    ascii_only = F.octet_length(text) == F.char_length(text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def template_runs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row for each run of each template: its hash, words and place ``t``, and what the template allows."""
    rows = []
    given = spark.createDataFrame([(i, t.text) for i, t in enumerate(templates)], "template int, text string")
    for i, words in given.select("template", words_of(F.col("text"))).collect():
        size, label, exact = min(RUN, len(words)), templates[i].label, templates[i].exact
        for t in range(len(words) - size + 1):
            rows.append((i, label, exact, len(words), len(words) - size + 1, t, words[t : t + size]))
    runs = spark.createDataFrame(rows, "template int, label string, exact boolean, length int, runs int, t int, run array<string>")
    return runs.select("*", F.xxhash64(*[F.get("run", F.lit(k)) for k in range(RUN)]).alias("hash")).drop("run")


def _matches(docs: DataFrame, text_col: str, templates: Sequence[Template]) -> DataFrame:
    """Places ``p`` of texts where a template's run stands, and for every text one row without a template."""
    text = F.col(f"`{text_col}`")
    # Each step is a column of its own, since an expression inside transform() is evaluated for every word.
    words = docs.select(_key(text).alias("text_key"), words_of(text).alias("words"))

    def hashes(size: int) -> Column:
        return F.transform("words", lambda word, i: F.xxhash64(word, *[F.get(F.col("words"), i + k) for k in range(1, size)]))

    every = F.concat(hashes(RUN), hashes(RUN - 1), F.array(F.lit(None).cast("long")))
    listed = words.select("text_key", F.size("words").alias("n_words"), every.alias("hashes"))
    # Only short columns stand beside the exploded one: they are copied to each of its rows.  The outer form keeps
    # the optimizer from adding a filter on the array, for which the words would be split again and again.
    at = listed.select("text_key", "n_words", F.posexplode_outer("hashes").alias("i", "hash"))
    # The templates are a fixed short list, so their runs can always be broadcast.
    known = F.broadcast(template_runs(docs.sparkSession, templates))
    p = F.when(F.col("i") < F.col("n_words"), F.col("i")).otherwise(F.col("i") - F.col("n_words"))
    found = at.join(known, "hash", "left").where(F.col("template").isNotNull() | (F.col("i") == 2 * F.col("n_words")))
    return found.select("text_key", "n_words", "template", "label", "exact", "length", "runs", "t", (p - F.col("t")).alias("diagonal"))


def license_spans(docs: DataFrame, text_col: str = "text", templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Spans of the templates in each distinct text, and for every text one row with null from ``label`` on.

    ``text_key`` (SHA-256 of the text), ``n_words``, ``label``, ``exact``,
    ``first`` and ``last`` (words from 0) and ``share``, the part of the
    template's runs that the span holds.  Templates have two words or more.
    """
    one = ["text_key", "n_words", "template", "label", "exact", "length", "runs"]
    votes = _matches(docs, text_col, templates).groupBy(*one, "diagonal").agg(F.collect_set("t").alias("votes"))
    by_place = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_place) > F.floor(F.col("length") / WORDS_PER_SHIFT)
    merged = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(by_place))
    spans = merged.groupBy(*one, "span").agg(
        F.min(F.col("diagonal") + F.array_min("votes")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("votes") + F.least(F.lit(RUN), "length") - 1).alias("last"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("votes")))) / F.col("runs")).alias("share"),
    )
    return spans.where(F.col("template").isNull() | (F.col("share") >= ENOUGH)).select("text_key", "n_words", "label", "exact", "first", "last", "share")


def scan_licenses(docs: DataFrame, text_col: str = "text", templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """The documents with what their texts hold of the templates.

    Added are ``n_words``; ``n_exact``, the number of places of exact
    phrases, with the smallest and largest word at which one starts
    (``first_word``, ``last_word``, null without any) and their labels
    (``exact_labels``); ``labels``, those of all spans; and ``score``, the
    share of its template that the best span holds (0 without any).  Labels
    are sorted and joined by commas.  A column of the documents with one of
    these names is kept as ``_own_<name>``.
    """
    docs, _ = set_aside(docs, (*ADDED, "text_key"))
    spans = license_spans(docs, text_col, templates)
    place = F.when(F.col("exact"), F.col("first"))
    found = spans.groupBy("text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(place).alias("n_exact"),
        F.min(place).cast("long").alias("first_word"),
        F.max(place).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("exact_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
    keyed = docs.withColumn("text_key", _key(F.col(f"`{text_col}`")))
    return keyed.join(found, "text_key", "left").drop("text_key")
