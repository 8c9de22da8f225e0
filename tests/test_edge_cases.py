"""Hand-worked edge cases of the marts, the month span, the column contract and the CSV reader."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.scalars import month_span
from tessera.plans.marts import payment_daily_stats, zone_daily_stats
from tessera.sources.contract import TRIP_CONTRACT, ContractError, contract_scan
from tessera.sources.zones import read_zone_csv, zones_from_lookup

TRIP_SCHEMA = ("pu_zone_id int, pickup_at timestamp_ntz, trip_distance_miles double, payment_type int, "
               "fare_amount double, tip_amount double, total_amount double")


def _t(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def trips(spark):
    # Hand-made trips for the test, one per rule they exercise.
    rows = [
        (1, _t("2024-01-01 00:00:00"), 1.0, 1, 10.0, 2.0, 12.0),
        (1, _t("2024-01-01 08:00:00"), 3.0, 2, 0.5, 5.0, 5.5),
        (1, _t("2024-01-01 09:00:00"), 2.0, 0, 1.0, 50.0, 51.0),
        (2, _t("2024-01-31 23:59:59"), None, None, 10.0, None, 10.0),
        (1, _t("2024-02-01 00:00:00"), 1.0, 1, 10.0, 1.0, 11.0),
        (1, _t("2023-12-31 23:59:59"), 1.0, 1, 10.0, 1.0, 11.0),
        (99, _t("2024-01-02 12:00:00"), 1.0, 1, 8.0, 0.0, 8.0),
        (2, _t("2024-01-02 13:00:00"), 0.0, 4, -5.0, 0.0, -5.0),
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(1, "B", "One", None), (2, "B", "Two", "s")],
                                 "zone_id int, borough string, zone_name string, service_zone string")


def test_zone_daily_stats_edge_cases(trips, zones):
    got = sorted(tuple(r) for r in zone_daily_stats(trips, zones, ["2024-01"]).collect())
    assert got == [
        (1, dt.date(2024, 1, 1), 3, Decimal("68.50"), Decimal("3.219"), Decimal("5.1000")),
        (2, dt.date(2024, 1, 2), 1, Decimal("-5.00"), Decimal("0.000"), None),
        (2, dt.date(2024, 1, 31), 1, Decimal("10.00"), None, Decimal("10.0000")),
    ]


def test_payment_daily_stats_edge_cases(trips):
    got = sorted(tuple(r) for r in payment_daily_stats(trips, ["2024-01"]).collect())
    assert got == sorted([
        ("cash", dt.date(2024, 1, 1), 1, Decimal("5.50")),
        ("credit_card", dt.date(2024, 1, 1), 1, Decimal("12.00")),
        ("other", dt.date(2024, 1, 1), 1, Decimal("51.00")),
        ("credit_card", dt.date(2024, 1, 2), 1, Decimal("8.00")),
        ("dispute", dt.date(2024, 1, 2), 1, Decimal("-5.00")),
        ("other", dt.date(2024, 1, 31), 1, Decimal("10.00")),
    ])


def test_non_finite_value_fails(spark, zones):
    bad = spark.createDataFrame([(1, _t("2024-01-05 10:00:00"), float("nan"), 1, 10.0, 1.0, 11.0)], TRIP_SCHEMA)
    with pytest.raises(Exception, match="not a finite number"):
        zone_daily_stats(bad, zones, ["2024-01"]).collect()


def test_decimal_overflow_fails(spark, zones):
    huge = spark.createDataFrame([(1, _t("2024-01-05 10:00:00"), 1.0, 1, 10.0, 1.0, 1e13)], TRIP_SCHEMA)
    with pytest.raises(Exception):
        zone_daily_stats(huge, zones, ["2024-01"]).collect()


def test_rounding_is_half_away_from_zero(spark, zones):
    rows = spark.createDataFrame([(1, _t("2024-01-05 10:00:00"), 1.0, 1, 10.0, 1.0, 1.005),
                                  (2, _t("2024-01-05 10:00:00"), 1.0, 1, 10.0, 1.0, -1.005)], TRIP_SCHEMA)
    got = {r["zone_id"]: r["total_revenue"] for r in zone_daily_stats(rows, zones, ["2024-01"]).collect()}
    assert got == {1: Decimal("1.01"), 2: Decimal("-1.01")}


@pytest.mark.parametrize("months,lo,hi", [
    (["2024-12"], "2024-12-01", "2025-01-01"),
    (["2024-03", "2024-01"], "2024-01-01", "2024-04-01"),
])
def test_month_span(months, lo, hi):
    assert month_span(months) == (_t(lo), _t(hi))


def test_empty_month_list_is_an_error():
    with pytest.raises(ValueError):
        month_span([])


def _source(spark, extra=True, drop=None):
    cols = {
        "VendorID": "1", "tpep_pickup_datetime": "TIMESTAMP_NTZ '2024-01-01 10:00:00'",
        "tpep_dropoff_datetime": "TIMESTAMP_NTZ '2024-01-01 10:20:00'", "passenger_count": "2.5D",
        "trip_distance": "1.5D", "PULocationID": "3", "DOLocationID": "4", "payment_type": "1L",
        "fare_amount": "10.0D", "tip_amount": "1.0D", "total_amount": "11.0D", "source_file": "'f.parquet'",
    }
    if extra:
        cols["RatecodeID"] = "1.0D"
    if drop:
        cols.pop(drop)
    return spark.range(1).selectExpr(*[f"{v} AS {k}" for k, v in cols.items()])


def test_contract_rounds_ties_to_even_and_ignores_extras(spark):
    row = contract_scan(_source(spark), TRIP_CONTRACT).collect()[0]
    assert row["passenger_count"] == 2 and "RatecodeID" not in row.asDict()
    seven = _source(spark).withColumn("passenger_count", F.lit(2.7))
    assert contract_scan(seven, TRIP_CONTRACT).collect()[0]["passenger_count"] == 3


def test_contract_matches_names_case_insensitively(spark):
    lower = _source(spark).withColumnRenamed("VendorID", "vendorid")
    assert contract_scan(lower, TRIP_CONTRACT).collect()[0]["vendor_id"] == 1


def test_missing_contract_column_fails(spark):
    with pytest.raises(ContractError):
        contract_scan(_source(spark, drop="tip_amount"), TRIP_CONTRACT)


def test_csv_doubled_quotes_and_blanks(spark, tmp_path):
    # A made-up lookup file for the test.
    path = tmp_path / "zones.csv"
    path.write_text('"LocationID","Borough","Zone","service_zone"\n'
                    '1,"Harbor","a ""q"" b, c","Boro Zone"\n'
                    '2,"Harbor"," Padded ",\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in zones_from_lookup(read_zone_csv(spark, str(path))).collect())
    assert rows == [(1, "Harbor", 'a "q" b, c', "Boro Zone"), (2, "Harbor", " Padded ", None)]
