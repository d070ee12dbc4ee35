"""Streams over a small landing directory made here, with a stop and restart."""

from __future__ import annotations

import os
import shutil

from delivery_rows import EXPECTED_TOTALS, FILE_NAMES, write_landing
from regionledger.streaming.jobs import run_clean_stream, run_ingest_stream, run_report_stream, run_totals_stream

EXPECTED_REPORT = {
    ("北京市", 5430.5, 12.0, 0.0, 1.0),
    ("广东省", 11320.25, 1.99, 3.25, 0.15),
    ("广西壮族自治区", 1.12, -0.01, 0.07, 0.02),
    ("香港特别行政区", 10.0, 1.0e7, 0.5, 0.01),
}


def feed_in_waves(scratch: str, run) -> list:
    """Copy the delivery into an input folder in two waves, running the job after each."""
    source = os.path.join(scratch, "delivery")
    write_landing(source)
    names = sorted(os.listdir(source))
    for i, name in enumerate(names):
        os.utime(os.path.join(source, name), (1_500_000_000 + i, 1_500_000_000 + i))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    results = []
    for wave in (names[:3], names[3:], []):
        for name in wave:
            src = os.path.join(source, name)
            if os.path.isdir(src):
                os.makedirs(os.path.join(feed, name), exist_ok=True)
            else:
                shutil.copy2(src, os.path.join(feed, name))
        results.append(run(feed, os.path.join(scratch, "out")))
    return results


def test_clean_stream_appends_each_file_once(spark, scratch):
    results = feed_in_waves(scratch, lambda feed, out: run_clean_stream(spark, feed, out).collect())
    final = results[-1]
    assert len(final) == 5 + 5 + 5
    assert len(results[1]) == len(final)
    assert {r.file_name for r in final} == set(FILE_NAMES.values())


def test_totals_stream_equals_batch_totals(spark, scratch):
    results = feed_in_waves(scratch, lambda feed, out: run_totals_stream(spark, feed, out).collect())
    assert {(r.source, r.province): r.total for r in results[-1]} == EXPECTED_TOTALS


def test_ingest_stream_lands_each_file_once(spark, scratch):
    results = feed_in_waves(scratch, lambda feed, out: run_ingest_stream(spark, feed, out).collect())
    final = results[-1]
    assert sorted(r.file_name for r in final) == sorted([*FILE_NAMES.values(), "fiscal_revenue_2017.csv"])
    for r in final:
        with open(os.path.join(scratch, "out", "raw", r.dataset, r.file_name), "rb") as a:
            with open(os.path.join(scratch, "delivery", r.file_name), "rb") as b:
                assert a.read() == b.read()


def forget_last_commit(checkpoint: str) -> int:
    """Drop the newest commit marker this test's run wrote, as if it crashed before committing."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def test_replayed_batch_neither_drops_nor_repeats_rows(spark, scratch):
    source = os.path.join(scratch, "delivery")
    write_landing(source)
    out = os.path.join(scratch, "out")
    first = sorted(tuple(r) for r in run_clean_stream(spark, source, out, files_per_batch=1).collect())
    replayed = forget_last_commit(os.path.join(out, "_checkpoint"))
    assert replayed >= 1
    again = sorted(tuple(r) for r in run_clean_stream(spark, source, out, files_per_batch=1).collect())
    assert again == first


def test_replayed_totals_batch_rebuilds_the_same_snapshot(spark, scratch):
    source = os.path.join(scratch, "delivery")
    write_landing(source)
    out = os.path.join(scratch, "out")
    run_totals_stream(spark, source, out, files_per_batch=1).collect()
    forget_last_commit(os.path.join(out, "_checkpoint"))
    totals = run_totals_stream(spark, source, out, files_per_batch=1).collect()
    assert {(r.source, r.province): r.total for r in totals} == EXPECTED_TOTALS


def test_many_batches_leave_few_snapshots(spark, scratch):
    from regionledger.streaming.common import KEPT_SNAPSHOTS, read_snapshot, write_snapshot

    table = f"{scratch}/numbers"
    for version in range(KEPT_SNAPSHOTS + 3):
        write_snapshot(spark.createDataFrame([(version,)], "n int"), table, version)
    assert len([name for name in os.listdir(table) if name.startswith("slot=")]) == KEPT_SNAPSHOTS
    assert [r.n for r in read_snapshot(spark, table, "n int").collect()] == [KEPT_SNAPSHOTS + 2]
    assert [r.n for r in read_snapshot(spark, table, "n int", before=KEPT_SNAPSHOTS + 2).collect()] == [KEPT_SNAPSHOTS + 1]


def test_an_invalid_amount_is_set_aside_once(spark, scratch):
    from regionledger.streaming.jobs import read_stream_quarantine

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/{FILE_NAMES['estate']}", "w", encoding="utf-8") as file:
        file.write("a,广东省,,,1.5,,,,z\nb,广东省,,,2,,,,z\n")
    totals = run_totals_stream(spark, f"{scratch}/landing", f"{scratch}/out").collect()
    assert [tuple(r) for r in totals] == [("estate", "广东省", 2)]
    aside = read_stream_quarantine(spark, f"{scratch}/out").collect()
    assert [tuple(r) for r in aside] == [("estate", FILE_NAMES["estate"], "广东省", "1.5")]


def test_stream_side_tables_account_for_every_line(spark, scratch):
    from delivery_rows import FACT_LINES

    from regionledger.streaming.jobs import read_stream_quarantine, read_stream_rejects

    source = os.path.join(scratch, "delivery")
    write_landing(source)
    out = os.path.join(scratch, "out")
    kept = run_clean_stream(spark, source, out).count()
    rejected = read_stream_rejects(spark, out).count()
    assert kept + rejected == sum(len(v) for v in FACT_LINES.values())
    totals_out = os.path.join(scratch, "totals")
    run_totals_stream(spark, source, totals_out).collect()
    assert read_stream_quarantine(spark, totals_out).count() == 0


def test_continuous_clean_stream_picks_up_files_as_they_land(spark, scratch):
    from delivery_rows import FACT_LINES

    from regionledger.streaming.jobs import read_batches, start_clean_stream, CLEANED_SCHEMA

    source = os.path.join(scratch, "delivery")
    write_landing(source)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch, "out")
    query = start_clean_stream(spark, feed, out, files_per_batch=2, every="1 second")
    try:
        for name in sorted(os.listdir(source)):
            if os.path.isfile(os.path.join(source, name)):
                shutil.copy2(os.path.join(source, name), os.path.join(feed, name))
            query.processAllAvailable()
    finally:
        query.stop()
    kept = read_batches(spark, os.path.join(out, "cleaned"), CLEANED_SCHEMA).count()
    assert kept == sum(1 for lines in FACT_LINES.values() for v in lines if v.startswith("keep"))
