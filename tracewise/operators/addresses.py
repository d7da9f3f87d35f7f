"""Patients whom the tracing service places at nearly the same address.

An address is the set of its words.  Two short sets that share four fifths of
their words differ by one word that only the longer one has, so a set meets
those that are equal to it once a word is left out.  Longer sets meet on four
of their few rarest words, of which similar ones must have those in common.
The number of comparisons follows the true neighbours, also where all
addresses are made of the same few hundred words.  Equal addresses are one
set from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS_LINES = [f"traced_address_{i}" for i in range(1, 6)]
# The least similarity, as a fraction.
SHARED, OF = 4, 5
# Similar sets of up to so many words differ by one word at most.
SHORT = 8
VERY_LONG = 40


def address_words(traced: DataFrame) -> DataFrame:
    """``(patient_id, words)``: the different words of each traced address, in order of the alphabet."""
    text = F.lower(F.concat_ws(" ", *ADDRESS_LINES))
    words = F.array_sort(F.array_distinct(F.filter(F.split(text, r"[\s\p{Punct}]+"), lambda word: word != "")))
    return traced.select("patient_id", words.alias("words")).where(F.size("words") > 0).distinct()


def _choices(words: Column, n: int) -> Column:
    """All ways to choose ``n`` of the words, in their order."""
    if n == 1:
        return F.transform(words, lambda word: F.array(word))
    return F.flatten(F.transform(words, lambda word, i: F.transform(
        _choices(F.slice(words, i + 2, F.size(words)), n - 1), lambda rest: F.concat(F.array(word), rest))))


def _one_word_more(sets: DataFrame) -> DataFrame:
    """``(one, two)``: sets of which one has all words of the other and a single further one."""
    without = F.transform("words", lambda left_out: F.filter("words", lambda word: word != left_out))
    longer = (sets.where(F.size("words").between(OF, SHORT))
              .select(F.col("words").alias("two"), F.explode(without).alias("one")))
    return sets.select(F.col("words").alias("one")).join(longer, "one").select("one", "two")


def _rare_words_shared(sets: DataFrame) -> DataFrame:
    """``(one, two)``: sets that may be similar and of which one at least has more than SHORT words."""
    # The shorter one has four fifths as many words at least.
    long = sets.where(F.size("words") * OF >= (SHORT + 1) * SHARED)
    listed = long.select("words", F.explode("words").alias("word"))
    uses = listed.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    ranked = (listed.join(uses, "word").groupBy("words")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "word")))["word"].alias("rarest")))
    size = F.size("words")
    # Of n words ceil(4n/5) must be shared, so k of the n - ceil(4n/5) + k rarest are.
    spare = size - F.floor((size * SHARED + OF - 1) / OF).cast("int")

    def keys(k: int) -> Column:
        return F.transform(_choices(F.slice("rarest", F.lit(1), spare + k), k), lambda chosen: F.xxhash64(F.lit(k), chosen))

    # Very long sets would have too many choices; both forms overlap by more than similar sets differ in size.
    entered = ranked.select("words", F.explode(F.concat(
        F.when(size <= VERY_LONG, keys(4)).otherwise(F.array()),
        F.when(size * OF >= VERY_LONG * SHARED, keys(1)).otherwise(F.array()))).alias("key"))
    left, right = (entered.withColumnRenamed("words", name) for name in ("one", "two"))
    small, large = F.least(F.size("one"), F.size("two")), F.greatest(F.size("one"), F.size("two"))
    return left.join(right, "key").where((F.col("one") < F.col("two")) & (large > SHORT) & (small * OF >= large * SHARED)
                                         ).select("one", "two").distinct()


def met(sets: DataFrame) -> DataFrame:
    """``(one, two)``: all pairs of different sets that have to be compared, each once."""
    return _one_word_more(sets).unionByName(_rare_words_shared(sets))


def similar_sets(sets: DataFrame) -> DataFrame:
    """``(one, two, similarity)``: pairs of different word sets, each once, that are similar enough.

    ``sets`` has each array ``words`` once, its words in order of the alphabet.
    """
    common = F.size(F.array_intersect("one", "two"))
    union = F.size("one") + F.size("two") - common
    return (met(sets).where(common * OF >= union * SHARED)
            .select("one", "two", (common / union).alias("similarity")))


def same_address_patients(traced: DataFrame) -> DataFrame:
    """``(patient_id, other_id, similarity)``: each pair of patients whose addresses share four fifths of their words."""
    placed = address_words(traced)
    near = similar_sets(placed.select("words").distinct())
    one, two = (placed.select(F.col("patient_id").alias(p), F.col("words").alias(side)) for p, side in (("p", "one"), ("q", "two")))
    same = one.join(two, F.col("one") == F.col("two")).where("p < q").select("p", "q", F.lit(1.0).alias("similarity"))
    other = near.join(one, "one").join(two, "two").where("p != q").select("p", "q", "similarity")
    return (same.unionByName(other).groupBy(F.least("p", "q").alias("patient_id"), F.greatest("p", "q").alias("other_id"))
            .agg(F.max("similarity").alias("similarity")))


# Expected-result SQL (DuckDB dialect) over ``traced``, the matched replies, used to test the plan.
SAME_ADDRESS_SQL = """
WITH a AS (SELECT DISTINCT patient_id, list_sort(list_distinct(list_filter(regexp_split_to_array(lower(concat_ws(' ',
             traced_address_1, traced_address_2, traced_address_3, traced_address_4, traced_address_5)),
             '[\\s!-/:-@\\[-`{-~]+'), lambda w: w <> ''))) AS words FROM traced),
p AS (SELECT x.patient_id, y.patient_id AS other_id, len(list_intersect(x.words, y.words)) AS common,
             len(x.words) + len(y.words) AS total
      FROM a x JOIN a y ON x.patient_id < y.patient_id WHERE len(x.words) > 0 AND len(y.words) > 0)
SELECT patient_id, other_id, max(common / (total - common)) AS similarity
FROM p WHERE common * 5 >= (total - common) * 4 GROUP BY ALL
"""
