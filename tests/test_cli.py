"""The command-line runner lists queries and writes results."""

from __future__ import annotations

import os

from souk.__main__ import main
from tests.conftest import tables


def test_run_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    assert main(["run", "order_status_distribution", "--tables", tables("sf0.001"),
                 "--out", out, "--partitions", "8"]) == 0
    assert spark.read.parquet(os.path.join(out, "order_status_distribution")).count() > 0
