"""The command line runs a refresh and writes a report."""

from __future__ import annotations

import tempfile

from encore.__main__ import main


def test_refresh_and_report(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    out = tempfile.mkdtemp(prefix="encore-cli-", dir="/tmp")
    assert main(["refresh", folder, f"{out}/warehouse"]) == 0
    assert main(["history-report", "daily_listening", f"{out}/warehouse", f"{out}/daily"]) == 0
    assert main(["report", "daily_listening", folder, f"{out}/daily_from_landing"]) == 0
    a = {tuple(r) for r in spark.read.parquet(f"{out}/daily").collect()}
    b = {tuple(r) for r in spark.read.parquet(f"{out}/daily_from_landing").collect()}
    assert a == b and a
