"""Saved report queries and their CSV snapshots.

A report is a Spark SQL query over named gold tables. The tenant's row
policy filters the base tables before the query runs, so the report can
group or filter freely without bypassing the policy.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeline.operators import security


@dataclass(frozen=True)
class Report:
    report_id: str
    query: str  # Spark SQL; base tables appear as {fct_daily_aggregates} etc.
    schedule: str = "0 6 * * 1"
    format: str = "csv"


REPORTS = {
    "weekly_source_volume": Report(
        "weekly_source_volume",
        """
        SELECT CAST(extract(YEAROFWEEK FROM date_key) AS INT) AS iso_year,
               CAST(weekofyear(date_key) AS INT) AS iso_week,
               source_id,
               CAST(sum(record_count) AS BIGINT) AS records,
               CAST(sum(error_count) AS BIGINT) AS errors
        FROM {fct_daily_aggregates}
        GROUP BY 1, 2, 3
        """),
}


class UnknownReportError(KeyError):
    pass


def run_report(spark: SparkSession, report_id: str, tenant: str, tables: dict[str, DataFrame],
               out_dir: str, policies: security.RowPolicyStore | None = None,
               run_time: dt.datetime | None = None) -> DataFrame:
    """Run a saved report for ``tenant`` and write it as CSV with a header.

    The snapshot lands in ``{out_dir}/{report_id}_{YYYYmmdd_HHMMSS}.csv``;
    the rows written are returned.
    """
    report = REPORTS.get(report_id)
    if report is None:
        raise UnknownReportError(report_id)
    fact = security.secured_fact(tables["fct_daily_aggregates"], tables["dim_sources"],
                                 tenant, policies)
    result = spark.sql(report.query, fct_daily_aggregates=fact)
    stamp = (run_time or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    path = f"{out_dir.rstrip('/')}/{report_id}_{stamp}.{report.format}"
    # All text is quoted, so that spaces, line breaks and quotes come back as they were.
    (result.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return result
