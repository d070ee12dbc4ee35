"""End to end on a hand-made delivery: exact totals and exact report text."""

from __future__ import annotations

import glob
import os

import pytest
from delivery_rows import (
    EXPECTED_REPORT_TEXT,
    FACT_LINES,
    line_frame,
    write_landing,
)
from regionledger.plans.pipeline import run_regional_report
from regionledger.plans.totals import run_clean_and_totals


def text_of(folder: str) -> list[str]:
    """Lines of a text output folder, part files read in name order."""
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def folder_bytes(folder: str) -> bytes:
    data = b""
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, "rb") as fh:
            data += fh.read()
    return data


def test_whole_chain_from_files_is_rerunnable(spark, scratch):
    landing = os.path.join(scratch, "landing")
    write_landing(landing)
    out = os.path.join(scratch, "out")
    rows = run_regional_report(spark, landing, out).collect()
    assert len(rows) == 4
    assert text_of(f"{out}/report") == EXPECTED_REPORT_TEXT
    first = {p: folder_bytes(f"{out}/{p}") for p in ("report", "gaps", "totals/bank", "lines/network/outcome=summed")}
    run_regional_report(spark, landing, out).collect()
    assert {p: folder_bytes(f"{out}/{p}") for p in first} == first
    manifest = {r.file_name: r for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert set(manifest) == {
        "bank_loans_2017_000001.csv",
        "estate_invest_2017_000001.csv",
        "eshop_orders_2017_000001.csv",
        "fiscal_revenue_2017.csv",
    }
    assert manifest["bank_loans_2017_000001.csv"].lines == len(FACT_LINES["bank"])
    for r in manifest.values():
        landed = os.path.join(out, "raw", r.dataset, r.file_name)
        with open(landed, "rb") as a, open(os.path.join(landing, r.file_name), "rb") as b:
            assert a.read() == b.read()
    gaps = set(text_of(f"{out}/gaps"))
    assert "西藏自治区,false,false,false,true" in gaps
    rejected = text_of(f"{out}/lines/bank/outcome=rejected")
    assert sorted(v.split(",")[0] for v in rejected) == sorted(v.split(",")[0] for v in FACT_LINES["bank"] if v.startswith("drop"))


def test_output_inside_input_is_refused(spark, scratch):
    landing = os.path.join(scratch, "landing")
    write_landing(landing)
    with pytest.raises(ValueError):
        run_regional_report(spark, landing, os.path.join(landing, "out"))
    with pytest.raises(ValueError):
        run_regional_report(spark, os.path.join(scratch, "landing"), scratch)


def test_every_line_lands_under_exactly_one_outcome(spark, scratch):
    from regionledger.operators import ESTATE

    # Made-up estate lines: one summed, one with a decimal amount, one too short.
    lines = ["p,北京市,c,t,10,m,d,s,x", "p,北京市,c,t,1.5,m,d,s,x", "p,北京市,c,t,3"]
    totals = run_clean_and_totals(spark, line_frame(spark, "estate", lines), ESTATE, scratch)
    assert [tuple(r) for r in totals.collect()] == [("北京市", 10)]
    assert text_of(f"{scratch}/lines/estate/outcome=summed") == ["北京市,10"]
    assert text_of(f"{scratch}/lines/estate/outcome=bad_amount") == ["北京市,1.5"]
    assert text_of(f"{scratch}/lines/estate/outcome=rejected") == ["p,北京市,c,t,3"]
