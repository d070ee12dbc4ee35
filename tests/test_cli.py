"""The command line runs a table job and the whole chain."""

from __future__ import annotations

import os

from delivery_rows import EXPECTED_REPORT_TEXT, write_landing

from regionledger.__main__ import main, parse_args


def test_job_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "totals")
    assert main(["job", "bank_totals", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_report_command_writes_report_text(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing")
    write_landing(landing)
    out = os.path.join(scratch, "out")
    assert main(["report", "--landing", landing, "--out", out]) == 0
    lines = spark.read.option("lineSep", "\n").text(os.path.join(out, "report")).collect()
    assert sorted(r.value for r in lines) == sorted(EXPECTED_REPORT_TEXT)
