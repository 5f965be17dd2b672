"""Approximate joins of short texts by their spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The greatest distance that shared deletions can find, and the cost of a word without a partner.
FARTHEST = 2


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, " "), lambda word: word != "")


def _without_one_character(text: Column) -> Column:
    each = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                       lambda at: F.concat(F.substring(text, F.lit(1), at - 1),
                                           F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(each)


def _without_one_word(words: Column) -> Column:
    return F.transform(words, lambda _, at: F.array_join(
        F.filter(words, lambda word, place: place != at), " "))


def shortened(text: Column) -> Column:
    """``text`` itself, less one or two characters, and less one word. Texts within a distance of 2
    have one of these in common."""
    once = _without_one_character(text)
    twice = F.flatten(F.transform(once, _without_one_character))
    return F.array_distinct(F.concat(F.array(text), once, twice, _without_one_word(words_of(text))))


def spelling_distance(a: Column, b: Column) -> Column:
    """The cost of the cheapest pairing of the words of two texts in order, or NULL if it is over 2.

    Paired words cost the characters to insert, delete or replace; a word without a partner costs 2.
    So within 2 either all words are paired, or one is left over and all others are equal.
    """
    one, other = words_of(a), words_of(b)
    paired = F.aggregate(F.zip_with(one, other, lambda x, y: F.levenshtein(x, y)), F.lit(0), lambda total, cost: total + cost)
    left_over = (F.array_contains(_without_one_word(one), F.array_join(other, " "))
                 | F.array_contains(_without_one_word(other), F.array_join(one, " ")))
    distance = F.when(F.size(one) == F.size(other), paired).when(left_over, F.lit(FARTHEST))
    return F.when(distance <= FARTHEST, distance)


def nearest_spellings(values: DataFrame, known: DataFrame, by: str) -> DataFrame:
    """The known spellings nearest to each value within a distance of 2, ties all kept.

    ``values`` has the columns ``by``, ``value`` and ``folded``, ``known`` has ``by``,
    ``known_spelling`` and ``known_folded``; the folded texts, words parted by single spaces, are
    compared where ``by`` is equal. Returns ``by``, ``value``, ``known_spelling`` and ``distance``;
    values with no spelling that near are left out. Both sides are joined on the shortened texts that
    they share. Values too long to have a partner are set aside first.
    """
    longest = known.agg(F.max(F.length("known_folded")), F.max(F.size(words_of(F.col("known_folded"))))).first()
    short = F.length("folded") <= (longest[0] or 0) + FARTHEST
    fewer = _without_one_word(words_of(F.col("folded")))  # a word without a partner may have any length
    possible = short | (F.size(words_of(F.col("folded"))) <= (longest[1] or 0) + 1)
    parts = F.when(short, shortened(F.col("folded"))).otherwise(fewer)
    pairs = (values.where(possible).select(by, "value", "folded", F.explode(parts).alias("part"))
             .join(known.select(by, "known_spelling", "known_folded",
                                F.explode(shortened(F.col("known_folded"))).alias("part")), [by, "part"])
             .select(by, "value", "known_spelling", "folded", "known_folded").distinct()
             .withColumn("distance", spelling_distance(F.col("folded"), F.col("known_folded"))))
    least = F.min("distance").over(Window.partitionBy(by, "value"))
    return (pairs.where("distance is not null").withColumn("least", least).where("distance = least")
            .select(by, "value", "known_spelling", "distance"))
