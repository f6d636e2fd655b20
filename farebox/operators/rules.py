"""Quality rules: a named predicate and what happens to a row it is true for.

Predicates are Spark SQL expressions over the typed trip columns, so a rule set
is plain configuration. A rule whose inputs are NULL is undecided: it never
flags a row, and an undecided quarantine rule routes the row to quarantine as
UNEVALUABLE_RULE instead of letting it fall through both outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARANTINE = "quarantine"
KEEP = "keep"
UNEVALUABLE = "UNEVALUABLE_RULE"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    disposition: str

    def column(self) -> Column:
        return F.expr(self.predicate)


# The trip rule catalogue, in the order flags are listed: three quarantine rules,
# then seven keep-and-flag rules. Distances and money are compared as rounded
# two-decimal values; passenger rules read the raw count, before 0 became NULL.
TRIP_RULES: tuple[Rule, ...] = (
    Rule("IMPOSSIBLE_DURATION", "dropoff_ts <= pickup_ts", QUARANTINE),
    Rule("EXCESSIVE_DURATION", "trip_duration_min > 720", QUARANTINE),
    Rule("IMPOSSIBLE_DISTANCE", "trip_distance > 200", QUARANTINE),
    Rule("NULL_BLOCK", "passenger_count_raw IS NULL", KEEP),
    Rule("NEGATIVE_FARE", "fare_amount < 0", KEEP),
    Rule("NEGATIVE_TOTAL", "total_amount < 0", KEEP),
    Rule("ZERO_DISTANCE", "trip_distance = 0", KEEP),
    Rule("ZERO_PASSENGERS", "passenger_count_raw = 0", KEEP),
    Rule("UNKNOWN_VENDOR", "vendor_id NOT IN (1, 2)", KEEP),
    Rule("OUT_OF_PERIOD",
         "partition_date < DATE'2024-01-01' OR partition_date >= DATE'2024-04-01'", KEEP),
)


def quarantine_rules(rules: tuple[Rule, ...] = TRIP_RULES) -> tuple[Rule, ...]:
    return tuple(r for r in rules if r.disposition == QUARANTINE)


def keep_rules(rules: tuple[Rule, ...] = TRIP_RULES) -> tuple[Rule, ...]:
    return tuple(r for r in rules if r.disposition == KEEP)


def flag_array(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that are true, in catalogue order; empty, never NULL.

    Built as a concatenation of one-element or empty arrays, which stays inside
    whole-stage code generation (a filtering lambda would not).
    """
    empty = F.array().cast("array<string>")
    if not rules:
        return empty
    return F.concat(*[F.when(F.coalesce(r.column(), F.lit(False)), F.array(F.lit(r.name))).otherwise(empty)
                      for r in rules])


def quarantine_reasons(rules: tuple[Rule, ...] = TRIP_RULES) -> Column:
    """True quarantine rules in order; ['UNEVALUABLE_RULE'] if none is true but one is undecided."""
    q = quarantine_rules(rules)
    hits = flag_array(q)
    undecided = F.lit(False)
    for r in q:
        undecided = undecided | r.column().isNull()
    return F.when((F.size(hits) == 0) & undecided, F.array(F.lit(UNEVALUABLE))).otherwise(hits)


def evaluate_rules(df: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Add one nullable boolean column per rule, named after the rule in lower case."""
    return df.withColumns({r.name.lower(): r.column() for r in rules})
