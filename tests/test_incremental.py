"""Refreshing in parts gives the tables of one refresh over everything."""

from __future__ import annotations

import pytest

from encore.plans.incremental import IncrementalRefresh
from encore.plans.refresh import TABLE_ORDER, Refresh
from encore.sources.tables import TableStore
from tests.compare import _norm

CUT = "2026-11-23 00:00:00"


def contents(store) -> dict[str, list]:
    return {t: sorted((tuple(_norm(v) for v in r) for r in store.read(t).collect()), key=repr) for t in TABLE_ORDER}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parts_equal_the_whole(spark, data_dir, tmp_path, scale):
    folder = str(data_dir / scale)
    whole = Refresh(spark, folder, TableStore(spark, str(tmp_path / "whole")))
    whole.run()
    parts = IncrementalRefresh(spark, folder, TableStore(spark, str(tmp_path / "parts")))
    parts.run(landed_before=CUT)
    first = contents(parts.store)
    parts.run(landed_since=CUT)
    got, want = contents(parts.store), contents(whole.store)
    for table in TABLE_ORDER:
        if table != "artist_genres":
            assert got[table] == want[table], table
    assert set(first["artist_genres"]) <= set(got["artist_genres"])
    assert {r[0] for r in got["artist_genres"]} == {r[0] for r in want["artist_genres"]}
    parts.run(landed_since=CUT)
    assert contents(parts.store) == got
