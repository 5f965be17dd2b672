"""Text and code helpers.

Each helper returns a native Spark expression (regexes, string and array functions), so it runs
inside whole-stage code generation or, for the array ones, as plain JVM expressions; none calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which TITLE starts a new word: white space, hyphen, slash, opening
# parenthesis and comma.
_WORD_STARTERS = r"\s\-/(,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_chars(c: Column | str) -> Column:
    """The characters of a string in ascending code-point order, repeats kept; NULL stays NULL.

    ``ecb`` -> ``bce``. Sorting UTF-8 bytes orders code points, so ``sort_array`` is exact.
    """
    return F.array_join(F.sort_array(F.split(_col(c), "")), "")


def collapse_repeats(c: Column | str) -> Column:
    """Collapses each run of one repeated character to a single one: ``CCD`` -> ``CD``."""
    return F.regexp_replace(_col(c), r"(?s)(.)\1+", "$1")


def squish(c: Column | str) -> Column:
    """Trims and collapses inner white space to single spaces."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def normalize_name(c: Column | str, joined_codes: tuple[str, ...] = ("K-42",)) -> Column:
    """Canonical spelling of a hand-typed name.

    In order: apostrophes are removed; each listed hyphenated code (any case) is written without
    its hyphen; every other character that is not an ASCII letter or digit becomes a space; space
    runs collapse; the ends are trimmed; each word gets an upper-case first letter and lower-case
    rest. ``mo's  ditch`` -> ``Mos Ditch``, ``k-42 sc`` -> ``K42 Sc``.
    """
    x = F.regexp_replace(_col(c), "'", "")
    for code in joined_codes:
        x = F.regexp_replace(x, "(?i)" + code.replace("-", r"\-"), code.replace("-", "").upper())
    x = F.regexp_replace(x, "[^A-Za-z0-9]+", " ")
    return F.initcap(F.trim(x))


def title_case(c: Column | str) -> Column:
    """Lower-cases, then upper-cases every letter that starts the text or follows white space,
    ``-``, ``/``, ``(`` or ``,``: ``lower eye-pool (side/main)`` -> ``Lower Eye-Pool (Side/Main)``.

    The text is split after each word-starting character, so every piece begins a word; the
    pieces are capitalised and joined back.
    """
    pieces = F.split(F.lower(_col(c)), f"(?<=[{_WORD_STARTERS}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def concat_text(*cols: Column | str, null_as: str = "NA") -> Column:
    """Concatenates, printing a missing part as ``null_as`` (as R's ``paste0`` prints ``NA``)."""
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit(null_as)) for c in cols])


def leading_number(c: Column | str) -> Column:
    """The whole number formed by the leading ASCII digits; NULL when there are none.

    ``329.5`` -> 329, ``77-80`` -> 77, ``215A`` -> 215, ``A12`` -> NULL.
    """
    digits = F.regexp_extract(_col(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def digits_to_number(c: Column | str, dtype: str = "bigint", strip_spaces: bool = False) -> Column:
    """The number spelled by a string of ASCII digits only, else NULL (``2F`` and ``3.5`` give
    NULL instead of the partial parse a plain cast allows). Optionally ignores surrounding spaces.
    """
    x = _col(c)
    if strip_spaces:
        x = F.trim(x)
    return F.when(x.rlike(r"^[0-9]+$"), x.try_cast(dtype))


def list_tokens(c: Column | str, separators: str = ", -") -> Column:
    """Splits a delimited list at any of the separator characters, dropping empty tokens.

    ``26, 33,29-32`` -> [26, 33, 29, 32]: a hyphenated pair gives its two endpoints, not a range.
    NULL stays NULL; a list with no tokens gives an empty array.
    """
    pattern = "[" + "".join("\\" + ch if ch in "-]\\^[" else ch for ch in separators) + "]"
    return F.filter(F.split(_col(c), pattern), lambda t: t != "")


MICROS_PER_DAY = 86_400_000_000


def wall_clock_date(ts: Column | str) -> Column:
    """The calendar date of a timestamp recorded as local wall-clock time without a zone.

    Such values are read as instants whose epoch microseconds spell the wall-clock time, so the
    date is taken from those microseconds; unlike ``to_date`` it does not move with the session
    time zone.
    """
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
