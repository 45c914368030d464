"""Jobs without an SQL statement, against plain-Python brute force on the real tables."""

import pytest

import brute
from helpers import bag
from wardflow.jobs import summaries
from wardflow.jobs.cleaning import bronze
from wardflow.sources.tables import read_table

TOKENS = brute.NULLS | {"?"}


@pytest.fixture(scope="module")
def mapping(spark, sf01):
    return [r.asDict() for r in read_table(spark, sf01, "mapping_lines").collect()]


@pytest.fixture(scope="module")
def records(spark, sf01):
    return brute.extract_records([r.asDict() for r in read_table(spark, sf01, "extract_lines").collect()])


def _lookup_dict(mapping):
    d = {}
    for f, _, key, ident, desc in brute.lookup_rows(mapping):
        if f == "ids_mapping.csv":
            d.setdefault(key, {}).setdefault(ident, []).append(desc)
    return d


@pytest.mark.parametrize("key,desc", [("admission_type_id", "admission_type_desc"),
                                      ("discharge_disposition_id", "discharge_disposition_desc"),
                                      ("admission_source_id", "admission_source_desc")])
def test_readmission_by_lookup(spark, sf01, mapping, key, desc):
    lk = _lookup_dict(mapping)[key]
    groups = {}
    for r in bronze(spark, sf01).select(key, "readmitted").collect():
        u = None if r.readmitted is None else r.readmitted.strip().upper()
        g = groups.setdefault(r[key], [0, 0, 0])
        g[0] += 1
        g[1] += u != "NO"
        g[2] += u == "<30"
    want = [(k, d, n, a / n, b / n) for k, (n, a, b) in groups.items()
            for d in lk.get(k, [None])]
    got = getattr(summaries, f"readmission_by_{key.removesuffix('_id')}")(spark, sf01).collect()
    assert bag(got) == bag(want)
