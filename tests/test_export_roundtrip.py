"""Exported JSON documents carry every column of their row, exactly."""

import datetime as dt
import json
import os

from cadence.sources.export import export_json
from cadence.sources.tables import read_table


def _expected(value):
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def test_export_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    table = read_table(spark, root, "activities")
    docs = export_json(spark, table, str(tmp_path / "export")).collect()
    rows = {(r.athlete_id, r.id): r for r in table.collect()}
    assert len(docs) == len(rows)
    for d in docs:
        doc = json.loads(d.doc)
        row = rows[(d.athlete_id, d.id)]
        assert set(doc) == set(table.columns)
        for c in table.columns:
            v = row[c]
            got = doc[c]
            if c == "raw_json" and v is not None:
                try:
                    assert got == json.loads(v)
                except ValueError:
                    assert got == v
            elif isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(got) == v
            elif isinstance(v, float):
                assert abs(got - v) <= 1e-9 * max(1.0, abs(v))
            else:
                assert got == _expected(v), (c, got, v)
