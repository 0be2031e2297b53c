"""Data-quality rules (expectations) over batch or streaming DataFrames.

A rule is a boolean column. A row violates it when the value is false *or
NULL*. Counts of passing and failing rows come from one aggregate over the
input, so checking several rules costs a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ExpectationFailed(Exception):
    """Raised when a fail-on-violation rule is broken; nothing has been written."""


def violates(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(False))


def passes(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def rule_counts(df: DataFrame, rules: dict[str, Column], dataset: str) -> DataFrame:
    """One row per rule: rule, dataset, passed_records, failed_records."""
    aggs = []
    for name, rule in rules.items():
        aggs.append(F.count_if(passes(rule)).alias(f"p_{name}"))
        aggs.append(F.count_if(violates(rule)).alias(f"f_{name}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("rule"), F.lit(dataset).alias("dataset"),
                     F.col(f"p_{name}").alias("passed_records"),
                     F.col(f"f_{name}").alias("failed_records"))
            for name in rules]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def keep_valid(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows that pass every rule (the drop-row action)."""
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & passes(rule)
    return df.where(cond)


def check_or_fail(df: DataFrame, rules: dict[str, Column], dataset: str) -> dict[str, int]:
    """Count violations and raise ``ExpectationFailed`` if any rule is broken.

    Returns the failed count per rule. The caller writes only after this
    returns, so a failed run leaves its target untouched.
    """
    counts = {r["rule"]: r["failed_records"] for r in rule_counts(df, rules, dataset).collect()}
    broken = {k: v for k, v in counts.items() if v}
    if broken:
        raise ExpectationFailed(f"{dataset}: rules violated {broken}")
    return counts
