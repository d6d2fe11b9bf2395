"""Every table job that has reference SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import duckdb
import pytest

from watchlog.plans import reference_sql, table_jobs

from .conftest import duck_rows, rows_of

TABLES = ("playback_events", "event_files", "event_lines", "operand_pairs")
NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(reference_sql) if n.endswith("_SQL") and n.isupper())


def test_every_reference_query_has_a_job():
    assert NAMES and all(hasattr(table_jobs, f"{n}_job") for n in NAMES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    d = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    yield d, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    d, con = tables
    got = rows_of(getattr(table_jobs, f"{name}_job")(spark, d))
    expected = duck_rows(con, getattr(reference_sql, f"{name.upper()}_SQL"))
    assert got == expected
