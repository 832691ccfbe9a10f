"""Flight-delay jobs over the ``flight_lines`` table (raw on-time CSV lines).

Each job is one scan, one narrow parse and at most one aggregation exchange;
the aggregates combine on the map side, so a hub airport holding a large share
of all flights does not make a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import flights as ops
from tessera.plans.common import job_output, table
from tessera.sources.text_files import read_splittable_lines

# Reference SQL (DuckDB) for the delay rate per origin and month.
DELAY_RATE_ORIGIN_MONTH_SQL = """
WITH parts AS (SELECT string_split(line, ',') AS p FROM flight_lines),
valid AS (
  SELECT p[17] AS origin, p[2] AS month, (p[16] <> 'NA' AND p[16] > '0') AS delayed
  FROM parts WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin'))
SELECT origin, month, count(*)::BIGINT AS n_flights, count_if(delayed)::BIGINT AS n_delayed,
       count_if(delayed) / count(*) * 100 AS pct_delayed
FROM valid GROUP BY origin, month
"""

# Reference SQL (DuckDB) for the delay rate per origin.
DELAY_RATE_ORIGIN_SQL = """
WITH parts AS (SELECT string_split(line, ',') AS p FROM flight_lines),
valid AS (
  SELECT p[17] AS origin, (p[16] <> 'NA' AND p[16] > '0') AS delayed
  FROM parts WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin'))
SELECT origin, count(*)::BIGINT AS n_flights, count_if(delayed)::BIGINT AS n_delayed,
       count_if(delayed) / count(*) * 100 AS pct_delayed
FROM valid GROUP BY origin
"""

# Reference SQL (DuckDB) for the delay rate with every (source_file, line_no) counted once.
DELAY_RATE_DISTINCT_LINES_SQL = """
WITH lines AS (SELECT DISTINCT source_file, line_no, line FROM flight_lines),
parts AS (SELECT string_split(line, ',') AS p FROM lines),
valid AS (
  SELECT p[17] AS origin, p[2] AS month, (p[16] <> 'NA' AND p[16] > '0') AS delayed
  FROM parts WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin'))
SELECT origin, month, count(*)::BIGINT AS n_flights, count_if(delayed)::BIGINT AS n_delayed,
       count_if(delayed) / count(*) * 100 AS pct_delayed
FROM valid GROUP BY origin, month
"""

# Reference SQL (DuckDB) for the typed flight records.
FLIGHT_CSV_SCAN_SQL = """
WITH parts AS (SELECT source_file, line_no, string_split(line, ',') AS p FROM flight_lines)
SELECT source_file, line_no, p[2] AS month, p[16] AS dep_delay, p[17] AS origin,
       (p[16] <> 'NA' AND p[16] > '0') AS delayed
FROM parts WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin')
"""

# Reference SQL (DuckDB) for the skipped lines and their reasons.
FLIGHT_LINE_QUARANTINE_SQL = """
WITH parts AS (SELECT source_file, line_no, line, string_split(line, ',') AS p FROM flight_lines)
SELECT source_file, line_no, line,
       CASE WHEN len(p) < 17 THEN 'short' ELSE 'header' END AS reason
FROM parts WHERE len(p) < 17 OR (p[2] = 'Month' AND p[17] = 'Origin')
"""

# Reference SQL (DuckDB) for the text form of the origin-and-month report.
DELAY_REPORT_LINES_SQL = """
WITH parts AS (SELECT string_split(line, ',') AS p FROM flight_lines),
valid AS (
  SELECT p[17] AS origin, p[2] AS month, (p[16] <> 'NA' AND p[16] > '0') AS delayed
  FROM parts WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin'))
SELECT origin || ' month ' || month AS report_key, count_if(delayed) / count(*) * 100 AS pct_delayed
FROM valid GROUP BY origin, month
"""

# Reference SQL (DuckDB) for the delay rate of stand-in flights built from the order tables.
DELAY_RATE_STANDIN_SQL = """
WITH f AS (
  SELECT n.n_name AS origin, month(CAST(l.l_shipdate AS DATE))::INTEGER AS month,
         CASE WHEN l.l_orderkey % 50 = 0 THEN NULL
              ELSE date_diff('day', CAST(o.o_orderdate AS DATE), CAST(l.l_shipdate AS DATE)) END AS dep_delay
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey)
SELECT origin, month, count(*)::BIGINT AS n_flights,
       coalesce(count_if(dep_delay > 0), 0)::BIGINT AS n_delayed,
       coalesce(count_if(dep_delay > 0), 0) / count(*) * 100 AS pct_delayed
FROM f GROUP BY origin, month
"""

# Reference SQL (DuckDB) for the worst month or months of each origin.
WORST_MONTH_PER_ORIGIN_SQL = """
WITH r AS (""" + DELAY_RATE_ORIGIN_MONTH_SQL + """)
SELECT origin, month, n_flights, n_delayed, pct_delayed FROM r
WHERE pct_delayed = (SELECT max(pct_delayed) FROM r r2 WHERE r2.origin = r.origin)
"""

# Reference SQL (DuckDB) for the per-file load check.
FLIGHT_FILE_VALIDATION_SQL = """
WITH parts AS (SELECT source_file, line_no, string_split(line, ',') AS p FROM flight_lines),
flags AS (
  SELECT source_file, line_no, len(p) < 17 AS short,
         len(p) >= 17 AND p[2] = 'Month' AND p[17] = 'Origin' AS header
  FROM parts)
SELECT source_file, count(*)::BIGINT AS n_rows, count_if(short)::BIGINT AS n_short,
       count_if(header)::BIGINT AS n_header, count_if(NOT short AND NOT header)::BIGINT AS n_valid,
       (count(*) - count(DISTINCT line_no))::BIGINT AS n_copies
FROM flags GROUP BY source_file
"""

# Reference SQL (DuckDB) for delayed flights per carrier against the delayed share of their origin and month.
CARRIER_DELAY_VS_EXPECTED_SQL = """
WITH f AS (
  SELECT p[17] AS origin, p[2] AS month, p[9] AS carrier, (p[16] <> 'NA' AND p[16] > '0')::INT AS late
  FROM (SELECT string_split(line, ',') AS p FROM flight_lines)
  WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin')),
e AS (SELECT *, avg(late) OVER (PARTITION BY origin, month) AS expected FROM f)
SELECT carrier, count(*) AS n_flights, sum(late)::BIGINT AS n_delayed, sum(expected) AS expected_delayed,
       CASE WHEN sum(expected) > 0 THEN sum(late) / sum(expected) END AS ratio
FROM e GROUP BY carrier
"""

# Reference SQL (DuckDB) for delay minutes per origin and reported cause.
DELAY_MINUTES_BY_CAUSE_SQL = r"""
WITH f AS (
  SELECT p[17] AS origin, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
         trim(unnest([p[25], p[26], p[27], p[28], p[29]]), E' \r') AS txt
  FROM (SELECT string_split(line, ',') AS p FROM flight_lines)
  WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin')),
v AS (SELECT origin, cause,
             CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN ltrim(txt, '+')::DOUBLE END AS v FROM f),
s AS (SELECT origin, cause, count(*) FILTER (v > 0) AS n_flights, coalesce(sum(v), 0) AS minutes FROM v GROUP BY ALL)
SELECT origin, cause, n_flights::BIGINT AS n_flights, minutes,
       minutes / nullif(sum(minutes) OVER (PARTITION BY origin), 0) AS share
FROM s
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "flight_lines").select("source_file", "line_no", "line")


def _rates_and_report(spark: SparkSession, rates: DataFrame, key, label: str, output: str | None) -> DataFrame:
    """Store the rates (Parquet, ``rates``) and the tab-separated report (text, ``report``)."""
    with job_output(spark, label, output) as out:
        rates.write.parquet(out.stage("rates"))
        stored = spark.read.parquet(out.stage("rates"))
        ops.report_lines(stored, key).write.text(out.stage("report"))
    return spark.read.parquet(out.done("rates"))


def delay_rate_origin_month(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Percentage of delayed flights per origin airport and month.

    Stores the rates as Parquet under ``<output>/rates`` and the tab-separated
    report ``<origin> month <month><TAB><pct>`` under ``<output>/report``;
    returns the stored rates.
    """
    rates = ops.delay_rate(ops.parse_flights(_lines(spark, tables_dir)))
    return _rates_and_report(spark, rates, ops.report_key(), "delay_rate_origin_month", output)


def delay_rate_origin(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Percentage of delayed flights per origin over all months and years.

    Stores the rates under ``<output>/rates`` and the report ``<origin><TAB><pct>``
    under ``<output>/report``.
    """
    rates = ops.delay_rate(ops.parse_flights(_lines(spark, tables_dir)), by=["origin"])
    return _rates_and_report(spark, rates, F.col("origin"), "delay_rate_origin", output)


def flight_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight records: month, departure delay, origin and delay flag per valid line."""
    return ops.parse_flights(_lines(spark, tables_dir))


def flight_line_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every skipped flight line with its reason, stored as Parquet quarantine output."""
    with job_output(spark, "flight_line_quarantine", output) as out:
        ops.quarantine_lines(_lines(spark, tables_dir)).write.parquet(out.stage("quarantine"))
    return spark.read.parquet(out.done("quarantine"))


def delay_report_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The origin-and-month report as (report_key, pct_delayed); also written as text lines."""
    rates = ops.delay_rate(ops.parse_flights(_lines(spark, tables_dir)))
    stored = _rates_and_report(spark, rates, ops.report_key(), "delay_report_lines", output)
    return stored.select(ops.report_key().alias("report_key"), "pct_delayed")


def delay_rate_standin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rate per origin and month on stand-in flights built from the order tables."""
    flights = ops.standin_flights(table(spark, tables_dir, "lineitem"), table(spark, tables_dir, "orders"),
                                  table(spark, tables_dir, "supplier"), table(spark, tables_dir, "nation"))
    return ops.delay_rate(flights)


def worst_month_per_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each origin, the month or months with the highest delay percentage."""
    return ops.worst_months(ops.delay_rate(ops.parse_flights(_lines(spark, tables_dir))))


def flight_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: rows, headers, short lines, valid flights and re-ingested copies."""
    return ops.file_validation(_lines(spark, tables_dir))


def approx_delay_quantiles_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per origin."""
    return ops.delay_quantiles(_lines(spark, tables_dir))


def approx_distinct_tails_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct tail numbers departing from each origin."""
    return ops.distinct_tails(_lines(spark, tables_dir))


def carrier_delay_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which carriers depart late more often than the airports and months they fly from explain."""
    return ops.carrier_delays(_lines(spark, tables_dir))


def delay_minutes_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per origin airport and reported cause, with the cause's share."""
    return ops.delay_causes(_lines(spark, tables_dir))


def flight_table_build(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the raw lines into a typed flight table without repeats, stored by year and month.

    The table lies under ``<output>/flights``.  Rows of a month are brought
    together before the write, large months in several parts, so folders hold
    few files.
    """
    flights = ops.typed_flights(_lines(spark, tables_dir))
    with job_output(spark, "flight_table_build", output) as out:
        flights.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(out.stage("flights"))
    return spark.read.schema(flights.schema).parquet(out.done("flights")).select(*flights.columns)


def delay_reports_from_folder(spark: SparkSession, paths: str | Sequence[str], output: str | None = None) -> DataFrame:
    """Both delay reports from a folder of on-time CSV files.

    One scan, in which large files are read by several tasks.  The text reports
    lie under ``<output>/origin`` and ``<output>/origin_month``; returns their
    rows as ``report, origin, month, n_flights, n_delayed, pct_delayed``.
    """
    with job_output(spark, "delay_reports", output) as out:
        ops.delay_rate(ops.parse_flights(read_splittable_lines(spark, paths))).write.parquet(out.stage("rates"))
        by_month = spark.read.parquet(out.stage("rates"))
        ops.report_lines(by_month, ops.report_key()).write.text(out.stage("origin_month"))
        ops.report_lines(ops.pooled_rates(by_month), F.col("origin")).write.text(out.stage("origin"))
    by_month = spark.read.parquet(out.done("rates"))
    columns = ["report", "origin", "month", "n_flights", "n_delayed", "pct_delayed"]
    by_origin = ops.pooled_rates(by_month).withColumns({"report": F.lit("origin"), "month": F.lit(None).cast("string")})
    return by_month.withColumn("report", F.lit("origin_month")).select(columns).unionByName(by_origin.select(columns))
