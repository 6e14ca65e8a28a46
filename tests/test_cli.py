"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from tillroll.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names()
    assert "customer_spend" in listed and "customer_scorecard" in listed


def test_writes_a_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "top")
    main(["top_products", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == 10
