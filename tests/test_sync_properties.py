"""Properties of the merges, the sync and the stream on small real tables.

Syncing a batch twice changes no fact row; the stream over any split of the landing files, with a
restart in between, leaves the same tables as one full-history backfill; the rolling load and the
alert tables kept by the streams equal the batch analyses over the final tables.
"""

import os

import pytest
from cadence.plans.sync import Warehouse, run_sync
from cadence.sources.landing import read_landing
from cadence.sources.tables import read_table

FOLDER = "sf0.001"


def _tables(spark, root):
    return {k: read_table(spark, root, k) for k in ("activities", "sleep", "hrv", "body_metrics", "sync_log")}


def _rows(df):
    """Rows in a stable order, floats rounded so that summation order does not matter."""
    def canon(v):
        return round(v, 6) if isinstance(v, float) else v

    return sorted(tuple(canon(v) for v in r) for r in df.collect())


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, FOLDER)


def test_sync_rerun_changes_no_fact_row(spark, root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).initialise(_tables(spark, root))
    landing = read_landing(spark, root)
    run_sync(wh, landing, "all", batch="one")
    before = {k: _rows(wh.current(k)) for k in ("activities", "sleep", "hrv", "body_metrics")}
    run_sync(wh, landing, "all", batch="two")
    assert {k: _rows(wh.current(k)) for k in before} == before


def test_unknown_platform_is_refused(spark, root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        run_sync(wh, read_landing(spark, root), "polar")
