"""Find licence notices in texts by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined with the places
where the templates have the same pair. A notice that is copied word for word
puts all its pairs on one diagonal: the same distance between the place in the
text and that in the template. An added or missing word moves the rest to a
neighbouring diagonal. A template counts as found where enough of its different
pairs follow each other in the text in the template's order.

Everything is Spark's own functions. Words are runs of digits, letters and
non-ASCII characters, A-Z lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import read

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that count wherever all their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Usual notices, which may be changed a little.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "This work is licensed under the GNU General Public License": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2.0",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
DRIFT = 2  # words by which neighbouring diagonals may differ
LEAST_VOTES = 0.7  # share of a notice's pairs that must be found
REACH = 10  # words by which a notice of up to 19 pairs can drift in all, with a pair lost each time
# How many pairs of a template follow each other from a diagonal on. Each is taken
# from the closest diagonal (near) that has it, after the place of the one before.
IN_ORDER = f"""aggregate(sequence(0, n_pairs - 1), struct(diagonal AS d, diagonal - 1 AS place, 0 AS n), (s, at) ->
    transform(array(array_min(transform(
        filter(near, x -> shiftright(x.mask, at) % 2 != 0 AND abs(x.diagonal - s.d) <= {DRIFT} AND x.diagonal + at > s.place),
        x -> struct(abs(x.diagonal - s.d) AS far, x.diagonal AS d)
    ))), next -> if(next IS NULL, s, struct(next.d AS d, next.d + at AS place, s.n + 1 AS n)))[0]
).n"""


def words(text: Column) -> Column:
    """The words of a text. lower() also changes two other characters into ASCII letters, so texts with these take a slower way."""
    upper, odd = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", text.contains("\u0130") | text.contains("\u212a")
    return F.array_remove(F.split(F.when(odd, F.translate(text, upper, upper.lower())).otherwise(F.lower(text)), SEPARATORS), "")


def pairs(words: str) -> Column:
    """Hash of each word with the next one, in order."""
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - 1, 0)), (this, i) -> xxhash64(this, {words}[i + 1]))")


def template_pairs(spark: SparkSession) -> DataFrame:
    """template, label, exact, n_pairs, at and pair for each pair of words of PHRASES and NOTICES."""
    rows = [(text, label, exact) for exact, source in ((True, PHRASES), (False, NOTICES)) for text, label in source.items()]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean").withColumn("w", words(F.col("template")))
    return table.select("template", "label", "exact", (F.size("w") - 1).alias("n_pairs"), F.posexplode(pairs("w")).alias("at", "pair"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every row of docs (doc_id, text).

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word
    (the first and the last of these, null without any), base_labels, labels
    (with those of NOTICES), each distinct, sorted and comma-joined, and score:
    the largest share of a template that is there. Null and empty texts have no
    words. Repeated rows and null doc_ids each return a row; other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), words(F.col("text")).alias("w"))
    places = docs.select("key", F.posexplode(pairs("w")).alias("place", "pair"))
    # The templates are those above, so each executor can have them.
    votes = places.join(F.broadcast(template_pairs(docs.sparkSession)), "pair")
    votes = votes.groupBy("key", "template", "label", "exact", "n_pairs", (F.col("place") - F.col("at")).alias("diagonal"))
    # One bit for each of the template's pairs, 63 at most.
    votes = votes.agg(F.expr("bit_or(shiftleft(1L, at))").alias("mask"))
    exact = votes.where("exact AND bit_count(mask) = n_pairs").select("key", "label", "exact", "diagonal", F.lit(1.0).alias("share"))
    notice = Window.partitionBy("key", "template")
    fuzzy = votes.where("NOT exact").withColumn("any", F.bit_count(F.bit_or("mask").over(notice))).where(F.col("any") >= LEAST_VOTES * F.col("n_pairs"))
    around = notice.orderBy("diagonal").rangeBetween(-REACH, REACH)
    fuzzy = fuzzy.withColumn("near", F.collect_list(F.struct("diagonal", "mask")).over(around))
    fuzzy = fuzzy.withColumn("share", F.expr(IN_ORDER) / F.col("n_pairs"))
    fuzzy = fuzzy.where(F.col("share") >= LEAST_VOTES).select("key", "label", "exact", "diagonal", "share")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(of)), ",")

    start, label = F.when(F.col("exact"), F.col("diagonal")).cast("long"), F.col("label")
    found = exact.union(fuzzy).groupBy("key").agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        labels(F.when(F.col("exact"), label)).alias("base_labels"),
        labels(label).alias("labels"),
        F.max("share").alias("score"),
    )
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    rows = docs.select("doc_id", "key", F.size("w").cast("long").alias("n_words"))
    return rows.join(found, "key", "left").drop("key").fillna(none)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read(spark, data_dir, "documents"))
