import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import flight_fields as ff
from tessera.operators import flights as ops
from tessera.plans import flight_jobs as jobs
from tessera.sources.files import OutputExistsError

from conftest import assert_same_rows

# Made-up on-time lines: fields not used by the jobs are "x".
LINES = [
    "Year,Month,x,x,x,x,x,x,x,x,x,x,x,x,x,DepDelay,Origin",
    "2006,1,x,x,x,x,x,x,x,x,x,x,x,x,x,5,IAH",
    "2006,1,x,x,x,x,x,x,x,x,x,x,x,x,x,0,IAH",
    "2006,1,x,x,x,x,x,x,x,x,x,x,x,x,x,-3,IAH",
    "2006,1,x,x,x,x,x,x,x,x,x,x,x,x,x,NA,IAH",
    "2006,2,x,x,x,x,x,x,x,x,x,x,x,x,x,12,IAH",
    "2007,2,x,x,x,x,x,x,x,x,x,x,x,x,x,1,IAH",
    "2008,1,x,x,x,x,x,x,x,x,x,x,x,x,x,,ORD",
    "2008,1,x,x,x,x,x,x,x,x,x,x,x,x,x,30,ORD",
    "2008,2,x,x,x,x,x,x,x,x,x,x,x,x,x,0.0,ORD",
    "2008,3,x,x,x,x,x,x,x,x,x,x,x,x,x,+5,ORD",
    "2008,1,x",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(LINES)],
                                 "source_file string, line_no long, line string")


def test_delay_rate_by_origin_and_month(lines):
    got = {(r.origin, r.month): (r.n_flights, r.pct_delayed)
           for r in ops.delay_rate(ops.parse_flights(lines)).collect()}
    assert got == {("IAH", "1"): (4, 25.0), ("IAH", "2"): (2, 100.0), ("ORD", "1"): (2, 50.0),
                   ("ORD", "2"): (1, 100.0), ("ORD", "3"): (1, 0.0)}


def test_header_kept_on_request(lines):
    got = {(r.origin, r.month): r.pct_delayed
           for r in ops.delay_rate(ops.parse_flights(lines, keep_header=True)).collect()}
    assert got[("Origin", "Month")] == 100.0


def test_delay_rate_by_origin(lines):
    got = {r.origin: (r.n_flights, r.pct_delayed)
           for r in ops.delay_rate(ops.parse_flights(lines), by=["origin"]).collect()}
    assert got == {"IAH": (6, 50.0), "ORD": (4, 50.0)}


def test_text_delay_rule(spark):
    df = spark.createDataFrame([(v,) for v in ["5", "12", "0.0", "0", "-3", "", "+5", " 7", "NA", None]], "d string")
    got = [r.x for r in df.select(ff.delayed_text(F.col("d")).alias("x")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False]


def test_quarantine_and_scan_cover_every_line(lines):
    q = ops.quarantine_lines(lines).collect()
    assert sorted((r.line_no, r.reason) for r in q) == [(1, "header"), (12, "short")]
    assert ops.parse_flights(lines).count() + len(q) == len(LINES)


def test_file_validation(spark, lines):
    dup = lines.unionByName(lines.where("line_no = 2"))
    (r,) = ops.file_validation(dup).collect()
    assert (r.n_rows, r.n_short, r.n_header, r.n_valid, r.n_copies) == (13, 1, 1, 11, 1)


def test_quantiles_are_values_within_rank_tolerance(spark):
    vals = [str(v) for v in range(1, 1001)] + ["NA", "", "+7", " 12.0 "]
    rows = [("f", i, "2006,1" + ",x" * 13 + f",{v},AAA") for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    (r,) = ops.delay_quantiles(df).collect()
    assert r.n_values == 1002
    for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert abs(got - math.ceil(q * 1002)) <= 11


def test_distinct_tails_exact_when_small(spark):
    rows = [("f", i, "2006,1" + ",x" * 8 + f",T{i % 37}" + ",x" * 4 + ",5,AAA") for i in range(500)]
    rows += [("f", 999, "2006,1" + ",x" * 8 + "," + ",x" * 4 + ",5,AAA")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    (r,) = ops.distinct_tails(df).collect()
    assert (r.n_flights, r.approx_tails) == (501, 37)


@pytest.mark.parametrize("name", ["delay_rate_origin_month", "delay_rate_origin", "flight_csv_scan",
                                  "flight_line_quarantine", "delay_report_lines", "delay_rate_standin",
                                  "worst_month_per_origin", "flight_file_validation"])
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, getattr(jobs, name.upper() + "_SQL"), sf001)


def test_odd_tables_match_reference_sql(spark, odd_dir):
    assert_same_rows(jobs.delay_rate_origin_month(spark, odd_dir), jobs.DELAY_RATE_ORIGIN_MONTH_SQL, odd_dir)


def test_month_counts_sum_to_origin_counts(spark, sf001):
    by_month = jobs.delay_rate_origin_month(spark, sf001).groupBy("origin").agg(F.sum("n_flights").alias("n"))
    by_origin = jobs.delay_rate_origin(spark, sf001)
    assert by_month.join(by_origin, "origin").where("n != n_flights").count() == 0


def test_report_written_once(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    jobs.delay_rate_origin_month(spark, sf001, output=out)
    lines = spark.read.text(f"{out}/report").collect()
    assert lines and all(" month " in r.value and "\t" in r.value for r in lines)
    with pytest.raises(OutputExistsError):
        jobs.delay_rate_origin_month(spark, sf001, output=out)


def test_approx_quantiles_within_rank_tolerance_on_table(spark, sf001):
    from conftest import duck
    con = duck(sf001)
    vals = {}
    for origin, v in con.execute("""
        WITH p AS (SELECT string_split(line, ',') AS p FROM flight_lines)
        SELECT p[17], TRY_CAST(regexp_replace(trim(p[16], ' '), '^\\+', '') AS DOUBLE)
        FROM p WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin')
          AND regexp_full_match(trim(p[16], ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')""").fetchall():
        vals.setdefault(origin, []).append(v)
    rows = jobs.approx_delay_quantiles_origin(spark, sf001).collect()
    assert {r.origin for r in rows} == set(vals)
    for r in rows:
        xs = sorted(vals[r.origin])
        n = len(xs)
        assert r.n_values == n and r.p50 <= r.p90 <= r.p99
        tol = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_distinct_tails_within_bounds_on_table(spark, sf001):
    from conftest import duck
    exact = dict(duck(sf001).execute("""
        WITH p AS (SELECT string_split(line, ',') AS p FROM flight_lines)
        SELECT p[17], count(DISTINCT CASE WHEN p[11] <> '' THEN p[11] END)
        FROM p WHERE len(p) >= 17 AND NOT (p[2] = 'Month' AND p[17] = 'Origin') GROUP BY p[17]""").fetchall())
    for r in jobs.approx_distinct_tails_origin(spark, sf001).collect():
        e = exact[r.origin]
        assert (r.approx_tails == e) if e < 100 else abs(r.approx_tails - e) <= 0.05 * e


def flight(month="1", carrier="AA", delay="5", origin="IAH", causes="", year="2006"):
    """A made-up on-time line of 29 fields; ``causes`` are the last five."""
    f = [year, month, "3", "4", "x", "0930", "x", "x", carrier, "12", "N1", "x", "x", "x", "-3.0", delay, origin, "ORD",
         "925", "x", "x", "0", "x", "x"]
    return ",".join(f + (causes or "NA,NA,NA,NA,NA").split(","))


def as_lines(spark, texts):
    return spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(texts)],
                                 "source_file string, line_no long, line string")


def test_carriers_against_their_airports_and_months(spark):
    lines = as_lines(spark, [flight(carrier="AA"), flight(carrier="AA"), flight(carrier="BB", delay="0"),
                             flight(carrier="BB"), flight(carrier="CC", delay="0", origin="SFO"), "short"])
    got = {r.carrier: tuple(r)[1:] for r in ops.carrier_delays(lines).collect()}
    assert got == {"AA": (2, 2, 1.5, 2 / 1.5), "BB": (2, 1, 1.5, 1 / 1.5), "CC": (1, 0, 0.0, None)}


def test_delay_minutes_per_cause(spark):
    lines = as_lines(spark, [flight(causes="+10, 5.5 ,NA,,4\r"), flight(causes="0.5,1e3,-4,x,4"), flight(origin="SFO")])
    got = {(r.origin, r.cause): (r.n_flights, r.minutes, r.share) for r in ops.delay_causes(lines).collect()}
    assert len(got) == 10 and got["SFO", "nas"] == (0, 0.0, None)
    assert got["IAH", "carrier"] == (2, 10.5, 10.5 / 20)
    assert got["IAH", "weather"] == (1, 5.5, 5.5 / 20)
    assert got["IAH", "nas"] == (0, -4.0, -4 / 20)
    assert got["IAH", "late_aircraft"] == (2, 8.0, 8 / 20)


def test_flight_table_holds_each_line_once(spark, tmp_path):
    tables = str(tmp_path / "t")
    as_lines(spark, [flight(), flight() + "\r", flight(month="x", delay="NA"), flight(year="99999999999"),
                     LINES[0], "short"]).write.parquet(f"{tables}/flight_lines.parquet")
    got = sorted((tuple(r) for r in jobs.flight_table_build(spark, tables, str(tmp_path / "o")).collect()), key=repr)
    rest = (3, 930, "AA", "12", "N1", "IAH", "ORD")
    assert got == [(2006, 1, *rest, 5.0, -3.0, 925.0, False, 2), (2006, None, *rest, None, -3.0, 925.0, False, 1),
                   (None, 1, *rest, 5.0, -3.0, 925.0, False, 1)]
    with pytest.raises(OutputExistsError):
        jobs.flight_table_build(spark, tables, str(tmp_path / "o"))
