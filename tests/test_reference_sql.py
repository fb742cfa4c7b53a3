"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""
import math

import duckdb
import pytest

from ledgerflow.plans import queries as Q
from ledgerflow.plans.reference_sql import REFERENCE_SQL

ENTITIES = ["party", "producer", "quote", "policy", "policy_fee", "billing_transaction", "claim",
            "fnol", "reinsurance_contract", "headcount", "plan_forecast", "late_claim"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ENTITIES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(Q, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    cur = con.execute(REFERENCE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    assert cols == df.columns
    assert len(got) == len(want)
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches, mismatches[:3]
