"""Discovery of the column sets that identify a table's rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Rows compared with each other first, to rule out sets without a job for each of them.
FIRST_ROWS = 1000


def _agreement(a: Row, b: Row) -> frozenset[int]:
    """The columns in which two rows are equal; NULL equals NULL."""
    return frozenset(i for i, (x, y) in enumerate(zip(a, b)) if x == y)


def _maximal(sets: set[frozenset[int]]) -> set[frozenset[int]]:
    return {s for s in sets if not any(s < other for other in sets)}


def _first_agreements(rows: list[Row]) -> set[frozenset[int]]:
    """The agreement of each row with the next one, once the rows are sorted by any one column."""
    found = set()
    for column in range(len(rows[0]) if rows else 0):
        ordered = sorted(rows, key=lambda row: (row[column] is None, str(row[column])))
        found |= {_agreement(a, b) for a, b in zip(ordered, ordered[1:])}
    return _maximal(found)


def equal_pair(df: DataFrame, columns: list[str]) -> list[Row]:
    """Two rows that are equal in all of ``columns``, or none if the columns are unique.

    All rows are counted by these columns alone, map-side first; only the example's rows are read
    in full."""
    wanted = [F.col(f"`{c}`").alias(f"__{i}") for i, c in enumerate(columns)]
    repeated = (df.groupBy(*wanted).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
                .drop("__rows").take(1))
    if not repeated:
        return []
    key = df.sparkSession.createDataFrame(repeated, df.select(*wanted).schema)
    same = F.lit(True)
    for i, c in enumerate(columns):
        same &= F.col(f"`{c}`").eqNullSafe(F.col(f"__{i}"))
    return df.join(F.broadcast(key), same, "left_semi").take(2)


def smallest_keys(df: DataFrame) -> list[list[str]]:
    """All sets of the fewest columns in which no two rows of ``df`` are equal, in column order.

    NULL equals NULL, and text is compared exactly. A table that holds some row twice has none; in an
    empty table, or one of a single row, every column is a key. The search goes up by size. Two rows
    that agree in some columns rule out every set of these columns, so each failed test rules out many
    others; sets that no known pair rules out are tested over all rows.
    """
    names = df.columns
    agreements = _first_agreements(df.take(FIRST_ROWS))

    def is_unique(columns: tuple[int, ...]) -> bool:
        nonlocal agreements
        if any(agreement.issuperset(columns) for agreement in agreements):
            return False
        pair = equal_pair(df, [names[i] for i in columns])
        if pair:
            agreements = _maximal(agreements | {_agreement(*pair) | set(columns)})
        return not pair

    for size in range(1, len(names) + 1):
        if size == 2 and not is_unique(tuple(range(len(names)))):
            return []
        keys = [columns for columns in combinations(range(len(names)), size) if is_unique(columns)]
        if keys:
            return [[names[i] for i in columns] for columns in keys]
    return []
