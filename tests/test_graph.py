"""Connected components against a brute-force union-find."""

import random

import pandas as pd
import pytest

from parcelcalc.operators import graph
from parcelcalc.plans.graph import linked_customer_components


def brute_force(scans: pd.DataFrame, anns: pd.DataFrame) -> dict[str, tuple[str, int]]:
    texts = {}
    for code, value in list(zip(scans.sendungs_code, scans.auftraggeber_ekp)) + list(zip(anns.shipment_code, anns.ekp_no)):
        if value is None:
            continue
        value = value.strip()
        if value:
            texts.setdefault(code, set()).add(value)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for values in texts.values():
        values = sorted(values)
        if len(values) < 2:
            continue
        for v in values:
            parent.setdefault(v, v)
        for a in values[1:]:
            ra, rb = find(a), find(values[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_components_match_union_find(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    scans = spark.read.parquet(f"{tables_dir}/scan_events.parquet")
    anns = spark.read.parquet(f"{tables_dir}/announcements.parquet")
    expected = brute_force(scans.toPandas(), anns.toPandas())
    got = {r.kunde: (r.komponente, r.groesse) for r in linked_customer_components(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("order", ["falling after the first", "shuffled"])
def test_long_chains_settle(spark, order):
    numbers = [0, *range(499, 0, -1)] if order == "falling after the first" else random.Random(3).sample(range(500), 500)
    links = [*zip(numbers, numbers[1:])]
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src long, dst long")
    assert {tuple(r) for r in graph.components(edges).collect()} == {(n, 0) for n in range(500)}


def test_no_edges_give_no_components(spark):
    assert graph.components(spark.createDataFrame([], "src long, dst long")).isEmpty()
