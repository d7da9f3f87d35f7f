"""Licence notices in documents, by diagonal voting.

Every pair of neighbouring words of every document meets the pairs of the
licence templates in a join.  A hit at word ``i`` of a
document and word ``j`` of a template votes for the diagonal ``i - j``,
where the template would start.  Votes are counted by diagonal; neighbouring
diagonals, which a missing or added word splits, are merged; and a merged
span counts if few enough changed words explain the pairs it lacks, and the
words that tell the licence from others are there.  A phrase asked for
word by word is a short template that has to be covered in full on a single
diagonal.

Everything is a DataFrame expression.  The templates are a fixed, small
table.  Defined results: a NULL text counts as empty; repeated rows get one
result each; words with letters outside ASCII never equal template words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracewise.llm.common import staged

# Phrases whose every exact occurrence is reported, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Notices that may be changed a little, their labels, and the words and pairs of words that may not.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files to deal in the software without restriction", "mit", ()),
    ("released under the mit license", "mit", ("mit",)),
    ("licensed under the apache license version 2 0", "apache-2", ("apache", "2")),
    ("you may not use this file except in compliance with the license", "apache-2", ()),
    ("licensed under the gnu general public license version 3", "gpl-3", ("gnu general", "version 3")),
    ("licensed under the gnu general public license version 2", "gpl-2", ("gnu general", "version 2")),
    ("licensed under the gnu lesser general public license", "lgpl", ("lesser",)),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd", ()),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-2", ("mozilla",)),
    ("licensed under a creative commons attribution noncommercial", "cc-by-nc", ("attribution noncommercial",)),
    ("licensed under a creative commons attribution sharealike", "cc-by-sa", ("attribution sharealike",)),
    ("licensed under cc by nc 4 0", "cc-by-nc", ("by nc",)),
    ("licensed under cc by sa 4 0", "cc-by-sa", ("by sa",)),
    ("licensed under cc by 4 0", "cc-by", ("by 4",)),
)
# What lies between words: everything in ASCII but digits and (lower-case) letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Diagonals this close belong to one notice.
NEAR = 3
# A notice may have one edit for so many of its words, and one in any case.
WORDS_PER_EDIT = 10


def _lowered(text: Column) -> Column:
    # The Kelvin sign would become an ASCII letter.
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("κ")))


def _template_pairs(docs: DataFrame) -> DataFrame:
    """``(gram, a, b, at, template, label, exact, grams, needs)`` of all templates.

    Of each list in ``needs``, one pair at least has to be found.
    """
    rows = []
    for number, (line, label, *kept) in enumerate((*PHRASES, *NOTICES)):
        words = line.split()
        pairs = [*zip(words, words[1:])]
        needs = [[at for at, pair in enumerate(pairs) if key in (*pair, " ".join(pair))] for keys in kept for key in keys]
        rows += [(*pair, at, number, label, number < len(PHRASES), len(pairs), needs) for at, pair in enumerate(pairs)]
    table = docs.sparkSession.createDataFrame(
        rows, "a string, b string, at int, template int, label string, exact boolean, grams int, needs array<array<int>>")
    return table.select(F.xxhash64("a", "b").alias("gram"), "*")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences found in each document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start),
    ``base_labels``, ``labels`` (with those of the notices) and ``score``,
    the largest share of a template that was found.
    """
    # row_hash tells rows apart; rows equal in it and the id have equal results.
    words = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"),
                        F.split(_lowered(docs["text"]), BETWEEN).alias("w"))
    # Text before the first or after the last word leaves an empty string there.
    words = words.withColumn("lead", F.expr("int(w[0] = '')"))
    words = words.withColumn("n_words", F.expr("greatest(0L, size(w) - lead - int(element_at(w, -1) = ''))"))
    # Two neighbours a row.  A first row, which no template matches, stands for the document.
    runs = words.select("doc_id", "row_hash", "lead", "n_words", F.posexplode(F.arrays_zip(
        F.expr("concat(array('\n'), w)").alias("x"), F.col("w").alias("y"))))
    runs = runs.withColumn("gram", F.xxhash64("col.x", "col.y"))
    same_words = F.expr("col.x = a and col.y = b")
    marks = staged(runs.join(F.broadcast(_template_pairs(docs)).withColumnRenamed("gram", "template_gram"),
                             (F.col("gram") == F.col("template_gram")) & same_words, "left")
                   .where("pos = 0 or template is not null")
                   .select("doc_id", "row_hash", "n_words", "pos", "template", "label", "exact", "grams", "needs", "at",
                           (F.col("pos") - 1 - F.col("lead") - F.col("at")).alias("diagonal")), "license-marks")
    hits = marks.where("pos > 0")
    key = ["doc_id", "row_hash", "template", "label", "exact", "grams", "needs"]
    diagonals = hits.groupBy(*key, "diagonal").agg(F.collect_set("at").alias("at"))
    along = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR), F.lit(True))
    # One changed word costs two pairs, an added one costs one.
    edits = F.expr("aggregate(zip_with(concat(array(-1), at), concat(at, array(grams)), (x, y) -> int((y - x) div 2)), "
                   "0, (x, y) -> x + y)")
    changed_little = (edits <= F.greatest(F.lit(1), F.floor((F.col("grams") + 1) / WORDS_PER_EDIT))) & F.expr(
        "forall(needs, one -> arrays_overlap(one, at))")
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy(*key, "span")
             .agg(F.min("diagonal").alias("start"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("at")))).alias("at"))
             .withColumn("cover", F.size("at") / F.col("grams"))
             .where((F.col("cover") == 1) | (~F.col("exact") & changed_little)))
    base = F.col("exact")
    found = spans.groupBy("doc_id", "row_hash").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("cover").alias("score"))
    counted = marks.where("pos = 0").select("doc_id", "row_hash", "n_words")
    same = (counted["row_hash"] == found["row_hash"]) & counted["doc_id"].eqNullSafe(found["doc_id"])
    return counted.join(found, same, "left").select(
        counted["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
