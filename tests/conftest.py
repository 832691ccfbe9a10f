import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["flight_lines", "corpus_files", "vocab_lines", "stop_words", "index_lines", "index_store",
          "score_lines", "documents", "lineitem", "orders", "supplier", "nation"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("tessera-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_rows(rows, digits=9):
    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, norm(x)) for k, x in v.items()))
        return v
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


def assert_same_rows(df, sql, tables_dir, digits=9):
    got = norm_rows(df.collect(), digits)
    exp = norm_rows(duck(tables_dir).execute(sql).fetchall(), digits)
    assert len(got) == len(exp)
    assert got == exp
