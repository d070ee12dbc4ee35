"""A raw zone kept in step with a landing directory. The files' contents are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from regionledger.sources import synced


def deliver(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def zone_bytes(spark, zone: str) -> dict[str, bytes]:
    return {r.file_name: Path(r.path).read_bytes() for r in synced.read_synced(spark, zone).collect()}


def actions(manifest) -> dict[str, tuple[str, int]]:
    return {r.file_name: (r.action, r.size_bytes) for r in manifest.collect()}


def test_only_changes_are_copied(spark, tmp_path):
    zone = str(tmp_path / "zone")
    first = {"bank_loans_1.csv": b"a,1\n", "bank_loans_2.csv": b"b,2\n", "fiscal_revenue_2016.csv": b"c,3", "_SUCCESS": b"x"}
    second = {"bank_loans_1.csv": b"a,1\n", "bank_loans_2.csv": b"b,3\n", "eshop_orders_1.csv": b"\xff\x00 d\r\n", "estate_invest_1.csv": b""}
    landed = synced.sync_landing(spark, deliver(tmp_path / "one", first), zone)
    assert set(actions(landed).values()) == {("added", 4), ("added", 3)}
    before = {r.file_name: r.path for r in synced.read_synced(spark, zone).collect()}

    later = deliver(tmp_path / "two", second)
    assert actions(synced.sync_landing(spark, later, zone)) == {
        "bank_loans_1.csv": ("kept", 4),
        "bank_loans_2.csv": ("replaced", 4),
        "eshop_orders_1.csv": ("added", 6),
        "fiscal_revenue_2016.csv": ("removed", 0),
    }
    assert zone_bytes(spark, zone) == {name: content for name, content in second.items() if content}
    after = {r.file_name: r.path for r in synced.read_synced(spark, zone).collect()}
    assert [name for name in after if after[name] == before.get(name)] == ["bank_loans_1.csv"]

    assert {action for action, _ in actions(synced.sync_landing(spark, later, zone)).values()} == {"kept"}
    assert len([f for f in Path(zone, "files").rglob("*.csv")]) == 5


def test_a_damaged_copy_fails_and_leaves_the_zone_as_it_was(spark, tmp_path, monkeypatch):
    zone = str(tmp_path / "zone")
    synced.sync_landing(spark, deliver(tmp_path / "one", {"bank_loans_1.csv": b"a,1\n"}), zone)
    land = synced.land_files

    def damaged(files, folder):
        # copies other bytes of the same length, as a faulty disk might
        wrong = deliver(tmp_path / "wrong", {"bank_loans_1.csv": b"a,3\n"})
        return land(files.selectExpr(f"'{wrong}/bank_loans_1.csv' AS path", "file_name", "size_bytes", "dataset"), folder)

    monkeypatch.setattr(synced, "land_files", damaged)
    with pytest.raises(Exception, match="copy differs from its source: bank_loans_1.csv"):
        synced.sync_landing(spark, deliver(tmp_path / "two", {"bank_loans_1.csv": b"a,2\n"}), zone)
    assert zone_bytes(spark, zone) == {"bank_loans_1.csv": b"a,1\n"}
