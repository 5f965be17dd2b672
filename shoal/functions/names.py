"""Column-header normalisation (operates on schema metadata, not on rows)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_NON_ALNUM = re.compile(r"[^A-Za-z0-9]+")
_LOWER_THEN_UPPER = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_CAPS_THEN_WORD = re.compile(r"(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Lower snake_case of one header; case changes split words.

    ``HUCunit`` -> ``hu_cunit``, ``SnorkelTimeStart`` -> ``snorkel_time_start``,
    ``X..of.divers`` -> ``x_of_divers``, ``SID`` -> ``sid``.
    """
    x = _NON_ALNUM.sub("_", name)
    x = _LOWER_THEN_UPPER.sub("_", x)
    x = _CAPS_THEN_WORD.sub("_", x)
    return x.lower().strip("_")


def clean_names(names: list[str]) -> list[str]:
    """Unique snake_case names in column order; a name already taken gets ``_2``, ``_3`` ..."""
    taken: set[str] = set()
    out = []
    for name in names:
        base = snake_case(name)
        candidate, k = base, 1
        while candidate in taken:
            k += 1
            candidate = f"{base}_{k}"
        taken.add(candidate)
        out.append(candidate)
    return out


def with_clean_names(df: DataFrame) -> DataFrame:
    """Renames every column of ``df`` to its unique snake_case name (a projection only)."""
    return df.toDF(*clean_names(df.columns))
