"""Records flattened from the landing responses equal a plain Python walk over the same JSON."""

import json
import os
from collections import Counter

import pytest

from cadence.sources.landing import landing_rejects, read_landing, read_payloads
from tests import bruteforce as bf


def _norm(x):
    """JSON value in a hashable form where 3600 and 3600.0 are the same number."""
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, float)):
        return ("n", float(x))
    if isinstance(x, list):
        return ("l", tuple(_norm(v) for v in x))
    return ("o", tuple(sorted((k, _norm(v)) for k, v in x.items())))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_payloads_matches_python_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = Counter(
        (r.athlete_id, r.platform, r.dataset, r.seq, r.pos, _norm(json.loads(r.record)))
        for r in read_payloads(read_landing(spark, root)).collect()
    )
    want = Counter()
    rows = bf.landing_rows(root)
    for platform, dataset in {(r["platform"], r["dataset"]) for r in rows}:
        for row, pos, rec in bf.records(rows, platform, {dataset}):
            if row["dataset"] == "auth":
                continue
            want[(row["athlete_id"], platform, dataset, row["seq"], pos, _norm(rec))] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_count_failed_responses(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = bf.landing_rows(root)
    want = Counter()
    for r in rows:
        if r["dataset"] == "auth":
            want["auth_failed"] += 1
        elif r["error"] is not None:
            want["fetch_error"] += 1
        elif not bf.parse(r["payload"])[1]:
            want["bad_json"] += 1
    got = Counter(r.reason for r in landing_rejects(read_landing(spark, root)).collect() if r.reason != "missing_id")
    assert got == want
