"""Data-quality rules, verdicts and quarantine.

A rule is a name and a boolean ``Column`` that is true when a row passes.
Rules never evaluate to NULL: a NULL comparison counts as a failure.
All rule counts are computed in one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMN = "DataQualityEvaluationResult"
FAILED_RULES_COLUMN = "DataQualityRulesFail"


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column

    def check(self) -> Column:
        return F.coalesce(self.passes, F.lit(False))


def is_complete(column: str) -> Rule:
    """Passes when the value is not NULL."""
    return Rule(f'IsComplete "{column}"', F.col(column).isNotNull())


def between(column: str, lo: float, hi: float, inclusive: bool) -> Rule:
    """Passes when the value lies between ``lo`` and ``hi``; NULL fails.

    ``inclusive`` must be chosen explicitly: the bounds belong to the range
    only when it is true.
    """
    c = F.col(column)
    cond = (c >= lo) & (c <= hi) if inclusive else (c > lo) & (c < hi)
    return Rule(f'ColumnValues "{column}" between {lo} and {hi}', cond)


def row_outcomes(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row, with the names of the rules it failed (in rule order) and
    ``Passed``/``Failed``."""
    failed = F.filter(F.array(*[F.when(~r.check(), F.lit(r.name)) for r in rules]),
                      lambda x: x.isNotNull())
    out = df.withColumn(FAILED_RULES_COLUMN, failed)
    return out.withColumn(RESULT_COLUMN, F.when(F.size(FAILED_RULES_COLUMN) > 0, "Failed")
                          .otherwise("Passed"))


def failed_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Quarantine: rows failing at least one rule, with their verdict."""
    any_failed = F.lit(False)
    for r in rules:
        any_failed = any_failed | ~r.check()
    return row_outcomes(df.where(any_failed), rules)


def passing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.check()
    return df.where(cond)


def rule_outcomes(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule, outcome, rows_checked, rows_failed``."""
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(~r.check()).alias(f"f{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(i).alias("pos"),
                 F.col(f"f{i}").alias("rows_failed")) for i, r in enumerate(rules)]))
    out = counts.select("rows_checked", stacked.alias("s")).select(
        "s.rule", "s.pos", "rows_checked", "s.rows_failed")
    return out.select(
        "rule", F.when(F.col("rows_failed") == 0, "Passed").otherwise("Failed").alias("outcome"),
        "rows_checked", "rows_failed")


def route_rows(df: DataFrame, routes: Mapping[str, Column]) -> dict[str, DataFrame]:
    """One DataFrame per named predicate; routes are independent and may overlap.

    Persist ``df`` first when several routes are written.
    """
    return {name: df.where(F.coalesce(cond, F.lit(False))) for name, cond in routes.items()}


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with ``<col>_null_count`` for each column."""
    cols = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_null_count") for c in cols])


def type_errors(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row counting, per named check, the rows where it is true (an error)."""
    return df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])


def as_text(df: DataFrame) -> DataFrame:
    """Each column rendered as text, named ``<col>_type_check``."""
    return df.select([F.col(c).cast("string").alias(f"{c}_type_check") for c in df.columns])
