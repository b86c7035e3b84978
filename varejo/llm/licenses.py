"""Find licence notices in texts by votes of word runs along offset diagonals.

Rows without an id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 4
NEIGHBOURS = 3
LEAST_COVER = 0.8
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases that name a licence wherever they stand.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Opening or customary notices of public licences, by label. Words in brackets tell the licence
#: from others with almost the same notice: they must stand in the text without a gap.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the [MIT License]"),
    ("apache-2", "Licensed under the [Apache License, Version 2].0"),
    ("gpl-3", "This work is licensed under the [GNU General Public] License, [version 3]"),
    ("gpl-2", "This work is licensed under the [GNU General Public] License, [version 2]"),
    ("gpl-3", "under the terms of the [GNU General Public] License as published by the Free Software Foundation, either [version 3] of the License"),
    ("gpl-2", "under the terms of the [GNU General Public] License as published by the Free Software Foundation; either [version 2] of the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2].0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "Licensed under [CC BY-NC 4].0"),
    ("cc-by", "This work is licensed under a Creative Commons [Attribution 4].0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons [Attribution-ShareAlike 4].0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons [Attribution-NoDerivatives 4].0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons [Attribution-NonCommercial 4].0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons [Attribution-NonCommercial-ShareAlike 4].0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons [Attribution-NonCommercial-NoDerivatives 4].0 International License"),
)


def word_runs(texts: DataFrame) -> DataFrame:
    """at and w0 to w3 for each word of text: its place and the words from it on, null past the end."""
    others = [c for c in texts.columns if c != "text"]
    words = texts.select(*others, F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0)).alias("w0"))
    for k in range(1, RUN):
        words = words.withColumn(f"w{k}", F.slice("w0", k + 1, F.size("w0")))
    zipped = F.arrays_zip(*[f"w{k}" for k in range(RUN)])
    return words.select(*others, F.posexplode(zipped).alias("at", "run")).select(*others, "at", "run.*")


def notice_runs(spark: SparkSession) -> DataFrame:
    """notice, label, place, run, n_words, decisive phrases and those in the run, for each word run of the notices: a few hundred rows."""
    rows = F.array(*[F.struct(F.lit(k).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text")) for k, (label, text) in enumerate(NOTICES)])
    texts = spark.range(1).select(F.explode(rows).alias("x")).select("x.*")
    spaced = lambda text: F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), " "), F.lit(" "))
    texts = texts.withColumn("decisive", F.transform(F.regexp_extract_all("text", F.lit(r"\[([^\]]+)\]"), F.lit(1)), spaced))
    runs = word_runs(texts)
    runs = runs.withColumn("n_words", F.count("*").over(Window.partitionBy("notice"))).filter(f"w{RUN - 1} is not null")
    words = F.concat(F.lit(" "), F.concat_ws(" ", *[f"w{k}" for k in range(RUN)]), F.lit(" "))
    told = F.filter("decisive", lambda phrase: F.contains(words, phrase))
    return runs.select("notice", "label", F.col("at").alias("place"), F.xxhash64(*[f"w{k}" for k in range(RUN)]).alias("run"), "n_words", F.size("decisive").alias("decisive"), told.alias("told"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each whole text of doc_id and text (null: empty).

    A run of four words that a notice shares votes for the difference of its places in
    text and notice. Differences up to NEIGHBOURS apart are one span, so a few words
    put in or left out do no harm. A span counts if its runs cover LEAST_COVER of the
    notice's words and hold all its decisive phrases, such as the version; score is the
    best cover of a span with these phrases, and 1 where a phrase of PHRASES stands.
    """
    docs = docs.filter("doc_id is not null")
    runs = word_runs(docs.select("doc_id", "text"))
    phrase = F.lit(None)
    for label, text in PHRASES.items():
        same = [F.col(f"w{k}") == word for k, word in enumerate(text.split())]
        here = same[0]
        for other in same[1:]:
            here = here & other
        phrase = F.when(here, label).otherwise(phrase)
    known = runs.select("doc_id", "at", phrase.alias("phrase"), F.xxhash64(*[f"w{k}" for k in range(RUN)]).alias("run"))
    hits = known.join(F.broadcast(notice_runs(docs.sparkSession)), "run", "left").filter("phrase is not null or notice is not null")
    # A phrase that starts a run of several notices is still one place.
    votes = hits.groupBy("doc_id", "notice", "label", "n_words", "decisive", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.array_distinct(F.flatten(F.collect_set("told"))).alias("told"),
        F.collect_set(F.when(F.col("phrase").isNotNull(), F.struct("at", "phrase"))).alias("phrases"),
    )
    ordered = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > NEIGHBOURS, F.lit(True))
    spans = votes.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(ordered))
    spans = spans.groupBy("doc_id", "notice", "label", "n_words", "decisive", "span").agg(F.flatten(F.collect_list("places")).alias("places"), F.flatten(F.collect_list("told")).alias("told"), F.flatten(F.collect_list("phrases")).alias("phrases"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + RUN - 1)))))
    spans = spans.withColumn("cover", F.when(F.size(F.array_distinct("told")) == F.col("decisive"), covered / F.col("n_words")).otherwise(0.0))
    found = spans.groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("phrases"))).alias("phrases"),
        F.collect_set(F.when(F.col("cover") >= LEAST_COVER, F.col("label"))).alias("noticed"), F.max("cover").alias("cover"),
    )
    base = F.array_sort(F.array_distinct("phrases.phrase"))
    found = found.select("doc_id", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.at").cast("long").alias("first_word"), F.array_max("phrases.at").cast("long").alias("last_word"),
                         F.array_join(base, ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union(base, "noticed")), ",").alias("labels"),
                         F.when(F.size("phrases") > 0, 1.0).otherwise(F.col("cover")).alias("score"))
    words = F.coalesce(F.regexp_count(F.translate("text", UPPER, LOWER), F.lit(WORD)), F.lit(0)).cast("long")
    every = docs.select("doc_id", words.alias("n_words")).join(found, "doc_id", "left")
    return every.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def licenses_of_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Scan the whole documents table."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
