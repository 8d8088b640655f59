"""Data quality checks and layer reconciliation.

Every check yields rows of (table_name, column_name, check_name, failures,
passed). Checks of one table that are plain counts run in a single
aggregation pass over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


def _rows(df: DataFrame, table: str, named: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregation pass computing each (column, check, failure count)."""
    agg = df.agg(*[expr.cast("long").alias(f"_c{i}") for i, (_, _, expr) in enumerate(named)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"),
                 F.coalesce(F.col(f"_c{i}"), F.lit(0)).alias("failures"))
        for i, (col, check, _) in enumerate(named)]))
    return agg.select(stacked.alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "r.check_name",
        F.col("r.failures").cast("long").alias("failures"),
        (F.col("r.failures") == 0).alias("passed"))


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL counts of ``columns`` in one aggregation pass."""
    return _rows(df, table, [(c, "not_null", F.count_if(F.col(c).isNull())) for c in columns])


def check_non_negative(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Numeric and at least 0; a non-numeric column fails on every row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    named = []
    for c in columns:
        if isinstance(types[c], NumericType):
            named.append((c, "non_negative", F.count_if(F.col(c) < 0)))
        else:
            named.append((c, "non_negative", F.count(F.lit(1))))
    return _rows(df, table, named)


def check_unique(df: DataFrame, table: str, columns: list[str] | str) -> DataFrame:
    """Rows whose non-NULL value (or value tuple) occurs more than once."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    label = ",".join(cols)
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    dup_rows = (keyed.groupBy(*cols).count().where(F.col("count") > 1)
                .agg(F.sum("count").alias("n")))
    return dup_rows.select(
        F.lit(table).alias("table_name"), F.lit(label).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failures"),
        (F.coalesce(F.col("n"), F.lit(0)) == 0).alias("passed"))


def combine(checks: list[DataFrame]) -> DataFrame:
    """Stack check results into one table with the standard columns."""
    return reduce(DataFrame.unionByName, checks).select(*CHECK_COLUMNS)


class QualityGateError(RuntimeError):
    """Raised when a layer fails its checks and must not be published."""


def enforce(results: DataFrame) -> list[dict]:
    """Collect the (small) check table and raise when any check failed."""
    rows = [r.asDict() for r in results.collect()]
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}"
                           f"={r['failures']}" for r in failed)
        raise QualityGateError(f"quality checks failed: {detail}")
    return rows


def check_relationship(child: DataFrame, child_name: str, key: str,
                       parent: DataFrame, parent_name: str,
                       parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent, and their distinct keys.

    Child rows are first counted per key (a partial aggregation, so only
    one row per key and map task is shuffled); the anti-join then runs on
    distinct keys rather than on every child row.
    """
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_key.join(parents, key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphans"),
                       F.count(F.lit(1)).alias("orphan_keys")).select(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
        F.col("orphans").cast("long"), F.col("orphan_keys").cast("long"),
        (F.col("orphans") == 0).alias("passed"))


def reconcile_layers(daily_metrics: DataFrame, fact: DataFrame) -> DataFrame:
    """Per (date_key, source_id), input totals next to gold totals where they differ.

    A missing side is NULL. A gold row of zeros with no input row is equal.
    """
    inp = daily_metrics.select(F.col("date_key").alias("i_date"), F.col("source_id").alias("i_src"),
                               F.col("total_records").alias("input_records"),
                               F.col("total_errors").alias("input_errors"))
    gold = fact.select(F.col("date_key").alias("g_date"), F.col("source_id").alias("g_src"),
                       F.col("record_count").alias("gold_records"),
                       F.col("error_count").alias("gold_errors"))
    cond = F.col("i_date").eqNullSafe(F.col("g_date")) & (F.col("i_src") == F.col("g_src"))
    both = inp.join(gold, cond, "full_outer")
    zero_gold_only = (F.col("i_src").isNull() & (F.col("gold_records") == 0)
                      & (F.col("gold_errors") == 0))
    differs = (~F.col("input_records").eqNullSafe(F.col("gold_records"))
               | ~F.col("input_errors").eqNullSafe(F.col("gold_errors")))
    return (both.where(differs & ~zero_gold_only)
            .select(F.coalesce("i_date", "g_date").alias("date_key"),
                    F.coalesce("i_src", "g_src").alias("source_id"),
                    F.col("input_records").cast("long"), F.col("input_errors").cast("long"),
                    F.col("gold_records").cast("long"), F.col("gold_errors").cast("long")))
