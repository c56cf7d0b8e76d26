"""Coverage of key ranges against SQL, and against plain loops over made-up loads."""

from __future__ import annotations

import random

import pytest

from fiscalflow.plans import coverage
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_coverage_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(coverage.load_coverage(spark, root), root, coverage.LOAD_COVERAGE_SQL)


def test_overlapping_loads_and_far_keys(spark):
    draw = random.Random(5)
    top = 2**63 - 1
    spans = [tuple(sorted(draw.sample(range(200), 2))) for _ in range(60)]
    spans += [(0, top), (5, top - 1), (2**40, 2**40 + 3), (7, 8), (7, 8)]
    loads = spark.createDataFrame([(lo, hi, n) for n, (lo, hi) in enumerate(spans)], "lo long, hi long, run_ts int")
    keys = {draw.randrange(220) for _ in range(90)} | {2**30, 2**40 + 2, 2**50, top, top - 1, -4, 0}
    ranges = coverage.ranges_between(loads)
    bounds = sorted({x for span in spans for x in span})
    want = list(zip([None, *bounds], [*bounds, None], strict=True))
    assert sorted(map(tuple, ranges.collect()), key=str) == sorted(want, key=str)
    over = {r.key_to: (r.loads, r.last_load) for r in coverage.loads_over(ranges, loads).collect()}
    for start, end in want[1:-1]:
        covering = [n for n, (lo, hi) in enumerate(spans) if lo <= start and end <= hi]
        assert over.get(end, (0, None)) == (len(covering), max(covering, default=None))
    rows = spark.createDataFrame([(key, key % 2 == 0) for key in keys], "key long, missing boolean")
    found = {r.key_to: (r.n, r.missing) for r in coverage.keys_by_range(rows, ranges).collect() if r.n}
    for start, end in want:
        inside = [k for k in keys if (start is None or k > start) and (end is None or k <= end)]
        assert found.get(end, (0, 0)) == (len(inside), sum(k % 2 == 0 for k in inside))


def test_keys_and_ranges_meet_without_comparing_pairs(spark, sf0001):
    plan = coverage.load_coverage(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_each_key_is_read_once_to_find_its_range(spark, sf0001):
    # A frame that ends with the last row is summed up anew for each row, which squares the work.
    plan = coverage.load_coverage(spark, sf0001)._jdf.queryExecution().analyzed().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
