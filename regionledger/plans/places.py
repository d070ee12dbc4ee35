"""Reports that look up places by the beginning of a text: aliases and cities.

Keys such as ``广东`` or ``广东安宁市`` miss the report, which compares provinces
exactly.  The alias report counts them for the province whose name or alias they
begin with.  The city report finds a shop address's city among those that loans
and real-estate projects name in the same province.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.functions import exact_sum, field_at, is_valid_amount, strip_padding
from regionledger.operators import (
    BANK,
    ESTATE,
    NETWORK,
    LineLayout,
    pivot_sources,
    province_of,
    sum_by_key,
    union_sources,
    well_formed,
    with_fields,
)
from regionledger.operators.prefixes import match_longest_prefix, name_lengths
from regionledger.plans.report import write_merged
from regionledger.plans.totals import SOURCES, source_totals
from regionledger.plans.workspace import job_folder, run_folder
from regionledger.sources.aliases import ALIAS_TABLE, alias_decisions, apply_alias_changes, in_force
from regionledger.sources.revenue import revenue_lookup
from regionledger.sources.tables import REVENUE_TABLE, read_all_lines, read_table

# Where loan and real-estate lines name the city.
LOAN_CITY, ESTATE_CITY = 18, 2


def province_aliases(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Apply all alias change files to the stored table (a new one by default); the names then in force."""
    lines = read_table(spark, tables_dir, ALIAS_TABLE)
    return apply_alias_changes(spark, lines, table or run_folder(spark, "province_aliases"))


def place_names(lookup: DataFrame, aliases: DataFrame) -> DataFrame:
    """``name, place``: each revenue province for itself, and every other alias for its province."""
    own = lookup.where("province <> ''").select(F.col("province").alias("name"), F.col("province").alias("place"))
    others = aliases.select(F.col("alias").alias("name"), F.col("province").alias("place"))
    return own.unionByName(others.join(own, "name", "left_anti"))


def placed_totals(long_totals: DataFrame, names: DataFrame) -> DataFrame:
    """``source, province, total`` with every key counted for the place of the longest name it begins with.

    A key without such a name stays as it is, but for its padding.  No amount is
    lost or counted twice.
    """
    stripped = long_totals.select("source", strip_padding("province").alias("key"), "total")
    placed = match_longest_prefix(stripped, "key", names, "name")
    keyed = placed.select("source", F.coalesce("place", "key").alias("province"), "total")
    return sum_by_key(keyed, ["source", "province"], "total")


def alias_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The report with padded, shortened and former province keys counted under their province.

    Written to ``out/report``, with the keys that are still incomplete in ``out/gaps``.
    """
    lookup = revenue_lookup(read_table(spark, tables_dir, REVENUE_TABLE))
    aliases = in_force(alias_decisions(read_table(spark, tables_dir, ALIAS_TABLE)))
    totals = placed_totals(source_totals(spark, tables_dir), place_names(lookup, aliases))
    return write_merged(spark, totals, lookup, out or job_folder(spark, "alias_report", tables_dir))


def _amounts(lines: DataFrame, layout: LineLayout, city: Column) -> DataFrame:
    """``province, city, amount`` of the lines that the totals sum."""
    amount = field_at("fields", layout.amount)
    summed = with_fields(lines.select("value")).where(well_formed(layout) & is_valid_amount(amount))
    return summed.select(province_of(layout).alias("province"), city.alias("city"), amount.try_cast("long").alias("amount"))


def _partly_summed(amounts: DataFrame, *keys: str) -> DataFrame:
    return amounts.groupBy(*keys, "province", "city").agg(exact_sum("amount").alias("amount"))


def city_totals(lines: dict[str, DataFrame]) -> DataFrame:
    """``province, city`` with the exact total of each source, NULL where it has no line there.

    A shop line's city is the longest known one that follows the province in its
    address, or empty.  Addresses are cut to the length of the longest city and
    summed before they are looked up, so a city with a third of all orders is
    looked up as few times as any other.
    """
    loans = _amounts(lines[BANK.source], BANK, field_at("fields", LOAN_CITY))
    estates = _amounts(lines[ESTATE.source], ESTATE, field_at("fields", ESTATE_CITY))
    named = _partly_summed(union_sources({BANK.source: loans, ESTATE.source: estates}), "source").checkpoint()
    cities = named.where("city <> ''").select("province", "city").distinct()

    longest = max(name_lengths(cities, "city"), default=0)
    address = field_at("fields", NETWORK.key)
    behind = F.substring(address, F.char_length(province_of(NETWORK)) + 1, F.lit(longest))
    orders = _partly_summed(_amounts(lines[NETWORK.source], NETWORK, behind)).withColumnRenamed("city", "behind")
    found = match_longest_prefix(orders, "behind", cities, "city", within=["province"])
    placed = found.select(F.lit(NETWORK.source).alias("source"), "province", F.coalesce("city", F.lit("")).alias("city"), "amount")
    totals = sum_by_key(named.unionByName(placed), ["source", "province", "city"], "amount")
    return pivot_sources(totals, ["province", "city"], SOURCES)


def city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three provincial totals broken down to cities."""
    return city_totals(read_all_lines(spark, tables_dir))
