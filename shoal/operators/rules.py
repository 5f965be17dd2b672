"""Ordered recoding rules kept as data.

A rule table has one row per rule: ``ruleset``, ``priority`` (ascending; the first match wins),
``kind`` (``exact``: the whole value equals ``pattern``, case-sensitive; ``regex``: ``pattern`` is
found anywhere in the value), ``pattern``, ``target`` (NULL means the result is NULL) and
``unmatched`` (``keep``: unmatched values pass through; ``null``: they become NULL).

The rule table is configuration: it is kept by hand and doesn't grow with the data, so it is read
whole, once. Applying a ruleset compiles it into one native ``CASE WHEN`` expression: consecutive
exact rules become a hash-set membership test (Catalyst turns large ``IN`` lists into ``InSet``)
and regex rules become ``RLIKE`` tests, evaluated with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, REGEX = "exact", "regex"


@dataclass(frozen=True)
class Rule:
    priority: int
    kind: str
    pattern: str
    target: str | None
    unmatched: str


class RuleBook:
    """The rulesets of one rule table."""

    def __init__(self, rules: DataFrame):
        self.rules_df = rules
        self._all: dict[str, list[Rule]] | None = None

    # ------------------------------------------------------------------ loading
    def ruleset(self, name: str) -> list[Rule]:
        """The rules of one ruleset in priority order (repeated exact patterns included;
        ``effective`` drops them)."""
        if self._all is None:
            rows = self.rules_df.select("ruleset", "priority", "kind", "pattern", "target",
                                        "unmatched").collect()
            self._all = {}
            for r in sorted(rows, key=lambda r: (r.ruleset, r.priority, r.kind, r.pattern)):
                self._all.setdefault(r.ruleset, []).append(
                    Rule(r.priority, r.kind, r.pattern, r.target, r.unmatched))
        return self._all.get(name, [])

    def unmatched_policy(self, name: str, rules: list[Rule] | None = None) -> str:
        policies = {r.unmatched for r in (rules if rules is not None else self.ruleset(name))}
        if len(policies) > 1:
            raise ValueError(f"ruleset {name} mixes unmatched policies {sorted(policies)}")
        return policies.pop() if policies else "keep"

    @staticmethod
    def effective(rules: list[Rule]) -> list[Rule]:
        """Rules that can still fire by pattern: a repeated exact pattern keeps its first rule."""
        seen: set[str] = set()
        out = []
        for r in rules:
            if r.kind == EXACT:
                if r.pattern in seen:
                    continue
                seen.add(r.pattern)
            elif r.kind != REGEX:
                raise ValueError(f"unknown rule kind {r.kind!r}")
            out.append(r)
        return out

    # ------------------------------------------------------------------ applying
    @staticmethod
    def _chain(rules: list[Rule], x: Column, default: Column) -> Column:
        """``CASE`` over the rules in order. A run of consecutive exact rules is one branch: a
        hash-set membership test (``IN``, compiled to ``InSet``) whose value is looked up in a
        literal map, so the generated code stays small however many patterns a run holds."""
        expr = None
        run: dict[str, str | None] = {}

        def add(cond: Column, value: Column):
            nonlocal expr
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)

        def flush():
            if not run:
                return
            targets = set(run.values())
            if len(targets) == 1:
                value = F.lit(targets.pop()).cast("string")
            else:
                pairs = []
                for pattern, target in run.items():
                    pairs += [F.lit(pattern), F.lit(target).cast("string")]
                value = F.try_element_at(F.create_map(*pairs), x)
            add(x.isin(list(run)), value)
            run.clear()

        for r in rules:
            if r.kind == EXACT:
                run.setdefault(r.pattern, r.target)
            else:
                flush()
                add(x.rlike(r.pattern), F.lit(r.target).cast("string"))
        flush()
        return default if expr is None else expr.otherwise(default)

    def apply(self, name: str, x: Column) -> Column:
        """The ruleset applied to ``x``: the target of the first matching rule, else ``x``
        (policy ``keep``) or NULL (policy ``null``). NULL input gives NULL."""
        rules = self.ruleset(name)
        policy = self.unmatched_policy(name, rules)
        default = x.cast("string") if policy == "keep" else F.lit(None).cast("string")
        return self._chain(self.effective(rules), x, default)

    def matches(self, name: str, x: Column) -> Column:
        """Whether any rule of the ruleset matches ``x``; false for NULL."""
        found = x.isin([r.pattern for r in self.ruleset(name) if r.kind == EXACT])
        for r in self.ruleset(name):
            if r.kind == REGEX:
                found |= x.rlike(r.pattern)
        return F.coalesce(found, F.lit(False))

    def patch(self, name: str, key: Column, current: Column) -> Column:
        """Overrides ``current`` with the target of the first rule matching ``key``; rows whose
        key matches no rule keep ``current``."""
        return self._chain(self.effective(self.ruleset(name)), key, current)


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Rules that can never fire.

    A rule is shadowed when an earlier rule of its ruleset (lower priority) is ``exact`` with the
    same pattern (``repeat``), or is ``regex`` and matches this rule's pattern while this rule is
    ``exact`` (``regex_shadow``). One row per shadowed rule: ruleset, priority, pattern, reason and
    shadowed_by (priority of the earliest shadowing rule).

    Repeats come from an aggregation per (ruleset, pattern). Regex shadows are tested by one
    expression per rule row: the regex rules (which cannot be joined on) are fetched and
    compiled into a chain ordered by priority, so no pairs of rules are materialised.
    """
    r = rules.select("ruleset", "priority", "kind", "pattern")
    first_exact = (r.where(F.col("kind") == EXACT)
                   .groupBy("ruleset", "pattern").agg(F.min("priority").alias("first_exact")))
    regex = r.where(F.col("kind") == REGEX).orderBy("ruleset", "priority").collect()
    regex_by = None
    for g in regex:
        cond = ((F.col("ruleset") == g.ruleset) & (F.col("priority") > g.priority)
                & (F.col("kind") == EXACT) & F.col("pattern").rlike(g.pattern))
        val = F.lit(g.priority)
        regex_by = F.when(cond, val) if regex_by is None else regex_by.when(cond, val)
    if regex_by is None:
        regex_by = F.lit(None).cast("int")
    flagged = (r.join(first_exact, ["ruleset", "pattern"], "left")
               .withColumn("repeat_by", F.when(F.col("first_exact") < F.col("priority"),
                                               F.col("first_exact")))
               .withColumn("regex_by", regex_by))
    by = F.least("repeat_by", "regex_by")
    return (flagged.where(by.isNotNull())
            .select("ruleset", "priority", "pattern",
                    F.when(F.col("repeat_by") == by, F.lit("repeat"))
                    .otherwise(F.lit("regex_shadow")).alias("reason"),
                    by.cast("int").alias("shadowed_by")))


__all__ = ["Rule", "RuleBook", "rule_conflicts"]
