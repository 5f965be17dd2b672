"""Cleaning operators: sentinels, fills, era merges, code canonicalisation and key handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.text import collapse_repeats, concat_text, sort_chars


def null_sentinels(c: Column, values: list) -> Column:
    """NULL where ``c`` holds a placeholder value (zero flow, a stray letter ...)."""
    return F.when(~F.coalesce(c.isin(values), F.lit(False)), c)


def fill_since(c: Column, date: Column, year: int, value) -> Column:
    """Fills a NULL ``c`` with ``value`` only for rows dated in ``year`` or later."""
    return F.coalesce(c, F.when(F.year(date) >= year, F.lit(value)))


def merge_by_era(new: Column, old: Column, date: Column, last_old_year: int) -> Column:
    """``new`` for rows dated after ``last_old_year``, ``old`` up to it, NULL without a date."""
    y = F.year(date)
    return F.when(y > last_old_year, new).when(y <= last_old_year, old)


def in_values(c: Column, values: list) -> Column:
    """Two-valued membership: NULL is never a member (so its negation keeps NULL rows)."""
    return F.coalesce(c.isin(values), F.lit(False))


def match_pattern(c: Column, regex: str) -> Column:
    """Case-sensitive, unanchored regex match that is never NULL: a NULL value does not match."""
    return F.coalesce(c.rlike(regex), F.lit(False))


def classify_membership(c: Column, values: list, yes: str, no: str) -> Column:
    """``yes`` for listed values, ``no`` for everything else, NULL included."""
    return F.when(in_values(c, values), F.lit(yes)).otherwise(F.lit(no))


def canonical_packed(c: Column, upper: bool = True) -> Column:
    """Packed one-character codes in canonical order: optionally upper-cased, then sorted."""
    return sort_chars(F.upper(c) if upper else c)


def code_set(c: Column, codes: str) -> Column:
    """Which of the one-character ``codes`` a packed string holds, as bits; 0 for none or NULL.
    Order, case and repetition don't matter."""
    bits = F.lit(0)
    for i, code in enumerate(codes):
        bits = bits + F.when(F.upper(c).contains(code), 1 << i).otherwise(0)
    return bits


def codes_in_set(bits: Column, codes: str) -> Column:
    """The codes of a ``code_set``, as an array."""
    return F.filter(F.array(*[F.when(bits.bitwiseAND(1 << i) != 0, F.lit(code))
                              for i, code in enumerate(codes)]), lambda code: code.isNotNull())


def merge_flag_code(codes: Column, measure: Column, flag: str = "C",
                    as_set: bool = False) -> Column:
    """Folds a positive measure into a packed code string as the letter ``flag``.

    Default (the published cleaning): measure > 0 gives ``flag`` + codes (NULL codes printed
    ``NA``) with adjacent repeats collapsed; measure = 0 gives the empty string; NULL measure
    gives NULL. ``as_set=True``: measure > 0 gives the sorted distinct letters of codes plus
    ``flag``; otherwise the codes unchanged.
    """
    positive = measure > 0
    if as_set:
        letters = F.array_union(F.filter(F.split(F.coalesce(codes, F.lit("")), ""),
                                         lambda t: t != ""), F.array(F.lit(flag)))
        return F.when(positive, F.array_join(F.sort_array(letters), "")).otherwise(codes)
    merged = collapse_repeats(concat_text(F.lit(flag), codes))
    return F.when(measure.isNull(), F.lit(None).cast("string")) \
        .when(positive, merged).otherwise(F.lit(""))


def split_key_suffix(c: Column) -> tuple[Column, Column]:
    """(unit, sub_level): ``215A`` and ``215a`` give (``215``, ``A``); other labels are kept
    whole with a NULL sub-level."""
    up = F.upper(c)
    hit = up.rlike(r"^[0-9]+[A-Z]$")
    return (F.when(hit, F.regexp_extract(up, r"^([0-9]+)", 1)).otherwise(c),
            F.when(hit, F.substring(up, -1, 1)))


def strip_unit_letter(c: Column) -> Column:
    """The unit with one trailing letter removed when the rest is digits, else the unit."""
    return F.when(c.rlike(r"^[0-9]+[A-Za-z]$"),
                  F.regexp_replace(c, "[A-Za-z]$", "")).otherwise(c)


def namespace_key(key: Column, source: str) -> Column:
    """``<key>_<source>`` with an integral key printed without decimals."""
    return F.concat(key.cast("bigint").cast("string"), F.lit("_" + source))
