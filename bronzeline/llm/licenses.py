"""Find license texts and phrases in documents by diagonal voting.

Every rolling pair of words of a document is hashed and joined to the places of
equal pairs in the license templates.  A hit votes for its diagonal: its place in the
document minus its place in the template.  Words added to or missing from a copy
move the rest of it to a neighbouring diagonal, so close diagonals are merged.
What a merged run covers of its template is the match's score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The two letters outside A-Z whose lower case begins with an ASCII letter, and stand-ins without that trait.
ODD_CASE = (("\u212a", "\u0138"), ("\u0130", "\u0131"))

#: Phrases that name a license wherever their words stand together.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Paragraphs of license texts and notices, each found by itself and also when slightly changed.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "including without limitation the rights to use copy modify merge publish distribute sublicense and "
            "or sell copies of the software and to permit persons to whom the software is furnished to do so"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not "
            "limited to the warranties of merchantability fitness for a particular purpose and noninfringement "
            "in no event shall the authors or copyright holders be liable for any claim damages or other "
            "liability whether in an action of contract tort or otherwise arising from out of or in connection "
            "with the software or the use or other dealings in the software"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and "
            "the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions "
            "and the following disclaimer in the documentation and or other materials provided with the "
            "distribution"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
            "or promote products derived from this software without specific prior written permission"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or "
            "implied warranties including but not limited to the implied warranties of merchantability and "
            "fitness for a particular purpose are disclaimed"),
    ("bsd", "be liable for any direct indirect incidental special exemplary or consequential damages including "
            "but not limited to procurement of substitute goods or services loss of use data or profits or "
            "business interruption however caused and on any theory of liability whether in contract strict "
            "liability or tort including negligence or otherwise arising in any way out of the use of this "
            "software even if advised of the possibility of such damage"),
    ("isc", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this "
            "software including all implied warranties of merchantability and fitness in no event shall the "
            "author be liable for any special direct indirect or consequential damages or any damages "
            "whatsoever resulting from loss of use data or profits whether in an action of contract negligence "
            "or other tortious action arising out of or in connection with the use or performance of this "
            "software"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license "
               "is distributed on an as is basis without warranties or conditions of any kind either express or "
               "implied"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without "
            "even the implied warranty of merchantability or fitness for a particular purpose"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
             "lesser general public license as published by the free software foundation"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse "
            "public license"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
              "software and accompanying documentation covered by this license"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the "
             "authors be held liable for any damages arising from the use of this software"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial "
             "applications and to alter it and redistribute it freely"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in "
                  "source code form or as a compiled binary for any purpose commercial or non commercial and by any "
                  "means"),
)
#: Share of a notice's word pairs that a match must hold, and the most words between merged diagonals.
LEAST_COVER = 0.8
SHIFT = 3


def words(text: Column) -> Column:
    """Lower-case words of a text; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    for letter, other in ODD_CASE:
        text = F.replace(text, F.lit(letter), F.lit(other))
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_pairs(of: Column) -> Column:
    """One hash for each word and the next; the last word has no pair."""
    return F.transform(F.slice(of, F.lit(1), F.greatest(F.size(of) - 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(of, i + 1)))


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of the templates: a fixed table of under a thousand rows."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(i < len(PHRASES)).alias("exact"),
                     F.split(F.lit(text), " ").alias("wanted"))
            for i, (label, text) in enumerate((*PHRASES, *NOTICES))]
    return (spark.range(1).select(F.inline(F.array(*rows)))
            .select("*", F.posexplode(word_pairs(F.col("wanted"))).alias("place", "pair"))
            .withColumn("wanted_pair", F.slice("wanted", F.col("place") + 1, 2))
            .withColumn("n_pairs", F.size("wanted") - 1).drop("wanted"))


def license_matches(docs: DataFrame) -> DataFrame:
    """Verified matches: doc_id, text_key, label, exact, first word, score; one row for each place."""
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    # The pairs are a column of their own, so that exploding them is compiled and copies no word list for each pair;
    # the outer form keeps the optimizer from testing their number on lists that it would build anew for that.
    pairs = (read.withColumn("pairs", word_pairs(F.col("words")))
             .select(*read.columns, F.posexplode_outer("pairs").alias("at", "pair")))
    votes = (pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair")
             .where(F.slice("words", F.col("at") + 1, 2) == F.col("wanted_pair"))
             .select("doc_id", "text_key", "template", "label", "exact", "n_pairs", "place",
                     (F.col("at") - F.col("place")).alias("diagonal")).distinct())
    of = ["doc_id", "text_key", "template", "label", "exact", "n_pairs"]
    diagonals = votes.groupBy(*of, "diagonal").agg(F.collect_set("place").alias("places"))
    line = Window.partitionBy(*of).orderBy("diagonal")
    near = ~F.col("exact") & (F.col("diagonal") - F.lag("diagonal").over(line) <= SHIFT)
    found = (diagonals.withColumn("run", F.sum(F.when(near, 0).otherwise(1)).over(line))
             .groupBy(*of, "run").agg(F.min("diagonal").alias("diagonal"),
                                      F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
             .withColumn("score", F.size("places") / F.col("n_pairs")))
    return found.where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVER)).select(
        "doc_id", "text_key", "label", "exact", F.greatest("diagonal", F.lit(0)).alias("first"), "score")


def license_report(docs: DataFrame) -> DataFrame:
    """Licenses per row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of the PHRASES, ``first_word`` and ``last_word``
    are the first and last place; ``base_labels`` names their licenses and ``labels``
    those of the notices too.  ``score`` is the best match's covered share, 0 without
    any.  Rows that repeat an id and a text get the same result; NULL and empty
    texts have no words and no license.
    """
    listed = lambda of: F.array_join(F.sort_array(F.collect_set(of)), ",")
    found = license_matches(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first"))).cast("long").alias("last_word"),
        listed(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        listed("label").alias("labels"), F.max("score").alias("score"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD.replace(r"\x60", r"\x40\x5B-\x60"))), F.lit(0))
                          .cast("long").alias("n_words"))
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in every whole text of ``documents``."""
    return license_report(table(spark, root, "documents"))
