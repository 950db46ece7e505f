import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerlens.schemas import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[8]")
               .appName("ledgerlens-tests")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(raw_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def same_rows(actual, expected, rel=1e-9, abs_=1e-6):
    """Multiset equality with float tolerance; returns (ok, message)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: [(x is None, str(x)) for x in r])
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: [(x is None, str(x)) for x in r])
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return False, f"width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if x is None or y is None:
                if x is not y:
                    return False, f"{ra} != {re_}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return False, f"{ra} != {re_}"
            elif x != y:
                return False, f"{ra} != {re_}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
