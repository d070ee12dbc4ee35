"""Physical plans: what each job should and should not do at scale."""

from __future__ import annotations

import os

from compare import evaluates_python, plan_text
from delivery_rows import line_frame

from regionledger.operators import BANK, NETWORK, clean_lines
from regionledger.plans.totals import totals_of
from regionledger.sources.tables import read_lines


def test_cleaning_is_narrow_and_prunes_columns(spark, data_root):
    lines = read_lines(spark, os.path.join(data_root, "sf0.01"), "network")
    plan = plan_text(clean_lines(lines, NETWORK))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert not evaluates_python(clean_lines(lines, NETWORK))


def test_cleaning_splits_each_line_once(spark):
    plan = plan_text(clean_lines(line_frame(spark, "bank"), BANK))
    assert plan.count("split(") == 1


def test_totals_aggregate_before_the_shuffle(spark, data_root):
    lines = read_lines(spark, os.path.join(data_root, "sf0.01"), "bank")
    plan = plan_text(totals_of(clean_lines(lines, BANK)))
    assert "partial_sum" in plan
    assert plan.count("Exchange (") == 1


def test_totals_read_only_the_summed_partition(spark, scratch):
    from regionledger.operators import ESTATE
    from regionledger.plans.clean import SUMMED, read_cleaned_outcomes, run_clean_outcomes

    lines = line_frame(spark, "estate", ["p,北京市,c,t,10,m,d,s,x", "p,北京市,c,t,x,m,d,s,x", "short"])
    out = os.path.join(scratch, "lines")
    run_clean_outcomes(spark, lines, ESTATE, out)
    plan = plan_text(read_cleaned_outcomes(spark, out, SUMMED))
    assert "PartitionFilters: [isnotnull(outcome" in plan and "summed" in plan
