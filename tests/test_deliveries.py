"""Files delivered again, withdrawn or in another encoding, and tables replaced while they are read."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regionledger.operators import ESTATE
from regionledger.operators.prefixes import match_longest_prefix
from regionledger.plans.pipeline import read_landed_lines, read_numbered_lines
from regionledger.plans.places import city_totals, place_names, placed_totals
from regionledger.plans.stages import clean_stage, total_stage
from regionledger.sources.aliases import apply_alias_changes
from regionledger.sources.encodings import read_recoded_lines, run_recoding
from regionledger.sources.published import publish, read_published, versions
from regionledger.streaming.jobs import run_clean_stream
from regionledger.streaming.redelivered import run_redelivery_stream


def put(folder: str, name: str, content: str | bytes) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as file:
        file.write(content.encode() if isinstance(content, str) else content)


def estate(province: str, amount: str) -> str:
    return f"P1,{province},city,type,{amount},2017-01,developer,open,s1\n"


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


# --- redelivered files --------------------------------------------------------


def test_a_new_delivery_replaces_the_files_share(spark, scratch):
    deliveries, out = f"{scratch}/in", f"{scratch}/out"
    a, b = "estate_invest_2017_a.csv", "estate_invest_2017_b c%41.csv"
    put(f"{deliveries}/01", a, estate("X", "10") + estate("X", "10") + estate("Y", "5"))
    put(f"{deliveries}/01", b, estate("X", "7") + estate("Z", "0") + estate("Z", "bad"))
    first = rows_of(run_redelivery_stream(spark, deliveries, out))
    assert first == Counter([("estate", "X", 27), ("estate", "Y", 5), ("estate", "Z", 0)])
    put(f"{deliveries}/03", a, estate("X", "10"))
    put(f"{deliveries}/04", b, "only a header\n")
    assert rows_of(run_redelivery_stream(spark, deliveries, out)) == Counter([("estate", "X", 10)])
    # An old delivery that arrives late changes nothing, nor does the newest one again.
    put(f"{deliveries}/02", a, estate("Y", "99"))
    put(f"{deliveries}/05", a, estate("X", "10"))
    assert rows_of(run_redelivery_stream(spark, deliveries, out)) == Counter([("estate", "X", 10)])
    put(f"{deliveries}/06", "withdrawn.txt", f"{a}\nnever delivered.csv\n")
    assert rows_of(run_redelivery_stream(spark, deliveries, out)) == Counter()
    put(f"{deliveries}/07", a, estate("W", "3"))
    assert rows_of(run_redelivery_stream(spark, deliveries, out)) == Counter([("estate", "W", 3)])


def test_deliveries_of_one_file_in_separate_batches_and_in_any_order(spark, scratch):
    name = "estate_invest_2017_a.csv"
    for order in ([3, 1, 2], [1, 2, 3]):
        deliveries = f"{scratch}/{order[0]}"
        for turn, delivery in enumerate(order):
            put(f"{deliveries}/{delivery}", name, estate("X", str(delivery)) * delivery)
            os.utime(f"{deliveries}/{delivery}/{name}", (turn + 1, turn + 1))
        assert rows_of(run_redelivery_stream(spark, deliveries, f"{deliveries}-out", files_per_batch=1)) == Counter([("estate", "X", 9)])


# --- encodings ----------------------------------------------------------------


@pytest.mark.parametrize("chunk_bytes", [1, 3, 1 << 20])
def test_encoding_is_decided_over_the_whole_file(spark, scratch, chunk_bytes):
    """Characters cut at the end of a chunk are still read, and the bytes of lines stay as they are."""
    texts = {"a.csv": "广东省,1\n\n\r\n北京市,𠀀", "b.csv": "﻿name,value\nname,value\n", "c.csv": "plain\n", "d.csv": "x\n" * 50 + "市\n"}
    for name, text in texts.items():
        put(f"{scratch}/in", name, text.encode("gb18030" if name in "a.csv d.csv" else "utf-8"))
    encodings = dict(run_recoding(spark, f"{scratch}/in", f"{scratch}/out", chunk_bytes).collect())
    assert encodings == {"a.csv": "GB18030", "b.csv": "UTF-8", "c.csv": "UTF-8", "d.csv": "GB18030"}
    for name, text in texts.items():
        with open(f"{scratch}/out/text/encoding={encodings[name]}/{name}", encoding="utf-8", newline="") as file:
            assert file.read() == text
    want = Counter((n, encodings[n], line) for n, text in texts.items() for line in text.removesuffix("\n").split("\n"))
    assert rows_of(read_recoded_lines(spark, f"{scratch}/out", chunk_bytes)) == want


def test_a_file_in_neither_encoding_fails(spark, scratch):
    put(f"{scratch}/in", "a.csv", b"good\n\xff\xff\n")
    with pytest.raises(Exception, match="valid in none of UTF-8, GB18030"):
        run_recoding(spark, f"{scratch}/in", f"{scratch}/out")


def test_a_carriage_return_stays_in_its_line(spark, scratch):
    """Files, numbered files and streams give the rows that a table of the same lines gives."""
    name, line = "estate_invest_2017_a.csv", estate("X", "1").replace("developer", "de\rveloper")
    put(f"{scratch}/in", name, line + line.replace("\n", "\r\n"))
    want = [line.removesuffix("\n"), line.replace("\n", "\r")]
    landed = spark.createDataFrame([(name,)], "file_name string")
    assert sorted(r.value for r in read_landed_lines(spark, f"{scratch}/in", landed).collect()) == sorted(want)
    assert [r.value for r in read_numbered_lines(spark, f"{scratch}/in").orderBy("line_no").collect()] == want
    assert run_clean_stream(spark, f"{scratch}/in", f"{scratch}/out").count() == 2


# --- publishing ---------------------------------------------------------------


def test_a_failed_publication_leaves_the_old_content(spark, scratch):
    table, schema = f"{scratch}/table", "id long"
    assert read_published(spark, table, schema).count() == 0
    publish(spark.range(3), table)
    reader = read_published(spark, table, schema)
    half_written = spark.range(0, 1000, 1, 4).where(F.when(F.col("id") == 999, F.raise_error(F.lit("stop"))).otherwise(True))
    with pytest.raises(Exception, match="stop"):
        publish(half_written, table)
    assert versions(table) == [1] and read_published(spark, table, schema).count() == 3
    publish(spark.range(0), table)
    assert read_published(spark, table, schema).count() == 0
    assert reader.count() == 3  # who began to read before goes on reading the same


# --- names and places ---------------------------------------------------------


def test_alias_changes_can_come_twice_and_in_any_order(spark, scratch):
    def lines(file_name: str, *values: str):
        rows = [(file_name, i + 1, value) for i, value in enumerate(values)]
        return spark.createDataFrame(rows, "file_name string, line_no int, value string")

    old = lines("2015.csv", "﻿A, Ax ", "B\t,Bx,note", "", ",Cx", "C,Cx", "　D ,Dx", "D,Dy")
    new = lines("2016.csv", "A", "C,", "B,By", "E,Ex")
    want = Counter([("B", "By", "2016.csv"), ("D", "Dy", "2015.csv"), ("E", "Ex", "2016.csv")])
    for name, order in {"ahead": (old, new), "twice": (old, new, new), "late": (new, old), "again": (old, new, old)}.items():
        for change in order:
            result = apply_alias_changes(spark, change, f"{scratch}/{name}")
        assert rows_of(result) == want, name


def test_longest_name_wins_and_rows_stay(spark):
    texts = spark.createDataFrame([("p", "abcd"), ("p", "abcd"), ("p", "ab"), ("q", "abcd"), ("p", ""), ("p", None)], "g string, t string")
    names = spark.createDataFrame([("p", "a", 1), ("p", "abc", 3), ("q", "abcde", 5), ("p", "", 0)], "g string, name string, n int")
    found = match_longest_prefix(texts, "t", names, "name", within=["g"]).select("g", "t", "n")
    assert rows_of(found) == Counter(
        {("p", "abcd", 3): 2, ("p", "ab", 1): 1, ("q", "abcd", None): 1, ("p", "", None): 1, ("p", None, None): 1}
    )
    assert match_longest_prefix(texts, "t", names.where("false"), "name", within=["g"]).count() == 6


def test_placing_keys_neither_loses_nor_repeats_an_amount(spark):
    schema = "source string, province string, total long"
    totals = spark.createDataFrame(
        [("bank", "广东省", 1), ("bank", " 广东", 2), ("bank", "广东安宁市", 4), ("bank", "广西", 8), ("estate", "　广东省", 16)], schema
    )
    lookup = spark.createDataFrame([("广东省",), ("湖南省",), ("",)], "province string")
    aliases = spark.createDataFrame([("广东", "广东省"), ("广东安", "湖南省"), ("广东省", "湖南省")], "alias string, province string")
    placed = rows_of(placed_totals(totals, place_names(lookup, aliases)))
    assert placed == Counter([("bank", "广东省", 3), ("bank", "湖南省", 4), ("bank", "广西", 8), ("estate", "广东省", 16)])


def test_cities_add_up_to_their_province(spark):
    def lines(*values: str):
        return spark.createDataFrame([(v,) for v in values], "value string")

    loan = lambda province, city, amount: ",".join(["x"] * 4 + [amount] + ["x"] * 13 + [city, "x", "x", province, "x"])
    order = lambda address, amount: f"1,2,3,{address},5,6,7,{amount},9,10"
    found = city_totals(
        {
            "bank": lines(loan("甲省", "乙市", "1"), loan("甲省", "", "2"), loan("丙省", "乙市东", "4")),
            "estate": lines("1,甲省,乙市东,4,8,6,7,8,9", "1,甲省,乙市东,4,bad,6,7,8,9"),
            "network": lines(*(order(a, "16") for a in ("甲省乙市东街", "甲省乙市西街", "甲省乙", "丙省乙市", "丁市"))),
        }
    )
    assert rows_of(found) == Counter(
        [
            ("甲省", "乙市", 1, None, 16), ("甲省", "", 2, None, 16), ("甲省", "乙市东", None, 8, 16),
            ("丙省", "乙市东", 4, None, None), ("丙省", "", None, None, 16), ("丁市", "", None, None, 16),
        ]
    )


# --- stages alone -------------------------------------------------------------


def test_one_stage_runs_again_over_corrected_text(spark, scratch):
    put(f"{scratch}/raw", "a.csv", estate("X", "1") + estate("X", "?") + "short\n")
    clean_stage(spark, f"{scratch}/raw", ESTATE, f"{scratch}/clean")
    run = lambda: rows_of(total_stage(spark, f"{scratch}/clean", f"{scratch}/totals", f"{scratch}/aside"))
    assert run() == Counter([("X", 1)])
    assert [r.value for r in spark.read.text(f"{scratch}/aside").collect()] == ["X,?"]
    put(f"{scratch}/clean", "correction.txt", "X,5\nY,2\n")
    assert run() == Counter([("X", 6), ("Y", 2)])
    with pytest.raises(ValueError, match="overlaps"):
        clean_stage(spark, f"{scratch}/raw", ESTATE, f"{scratch}/raw/clean")
