"""Column helpers on small hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ovenbird.functions import columns as C
from ovenbird.operators import cleaning, delivery, orders, pricing, relational
from ovenbird.sources import schemas


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_placeholders_are_exact_and_case_sensitive(spark):
    df = one_col(spark, ["", "null", "NULL", " null", " ", None, "4"])
    got = [r[0] for r in df.select(C.nullify("x")).collect()]
    assert got == [None, None, "NULL", " null", " ", None, "4"]


def test_measurements_drop_only_the_first_letter_run(spark):
    df = one_col(spark, ["6.2km", "6.2 km", "6.2", "25mins", "12.5 min", " 7 ", "null", None])
    got = [r[0] for r in df.select(C.measurement("x")).collect()]
    assert got == [6.2, 6.2, 6.2, 25.0, 12.5, 7.0, None, None]
    with pytest.raises(Exception):
        one_col(spark, ["1h30m"]).select(C.measurement("x")).collect()


def test_id_lists_trim_pieces_and_keep_repeats(spark):
    df = one_col(spark, ["1, 2", "8,8,4", " 3", None])
    got = [r[0] for r in df.select(C.id_list("x")).collect()]
    assert got == [[1, 2], [8, 8, 4], [3], None]


def test_weekday_names_are_padded_to_nine(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 1, 10),), (dt.datetime(2021, 3, 3, 10),)], "x timestamp_ntz")
    assert [r[0] for r in df.select(C.padded_weekday("x")).collect()] == ["Monday   ", "Wednesday"]


def test_day_offset_discards_whole_months(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 2, 2), dt.date(2021, 3, 31), dt.date(2020, 12, 15), dt.date(2020, 12, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "x date")
    got = [r[0] for r in df.select(C.day_offset_in_month("x", dt.date(2021, 1, 1))).collect()]
    assert got == [0, 1, 30, -17, 0, None]
    with pytest.raises(ValueError):
        C.day_offset_in_month("x", dt.date(2021, 1, 2))


def test_money_text_and_cancellation_tests(spark):
    df = spark.createDataFrame(
        [(62, "Customer Cancellation"), (None, "Customer Cancellation "), (5, "Delayed"), (7, None)], "a bigint, c string"
    )
    got = df.select(C.money_text("a"), C.is_not_cancelled("c"), C.is_completed("c"), C.is_cancelled("c")).collect()
    assert [tuple(r) for r in got] == [
        ("$62", False, False, True),
        (None, True, False, False),
        ("$5", True, False, False),
        ("$7", True, True, False),
    ]


def test_two_place_money_text_rounds_half_away(spark):
    df = spark.createDataFrame([("82.6",), ("13",), ("1.005",)], "x string").select(F.col("x").cast("decimal(20,3)").alias("x"))
    assert [r[0] for r in df.select(C.money_text_2dp("x")).collect()] == ["$82.60", "$13.00", "$1.01"]


def test_waits_do_not_depend_on_the_time_zone(spark):
    row = spark.createDataFrame([("2021-03-14 03:10:00", "2021-03-14 02:30:00")], "p string, o string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Los_Angeles"):  # clocks skip from 2 to 3 on that day
            spark.conf.set("spark.sql.session.timeZone", name)
            assert row.select(C.wait_minutes("p", F.col("o").cast("timestamp_ntz"))).first()[0] == 40.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_measurements_keep_their_digits(spark):
    texts = one_col(spark, ["0.00008335 km", "1E-13", " 12.123456789012345678min", "-7mins", "1E30", "null", None])
    got = [r[0] for r in texts.select(C.measurement_units("x")).collect()]
    assert got == [83350000000000, 100000, 12123456789012345678, -7 * 10**18, None, None, None]
    with pytest.raises(Exception, match="unparsable"):
        spark.createDataFrame([("25D",)], "t string").select(C.measurement("t")).collect()


def test_speeds_and_durations_are_exact_for_any_sign_and_digits(spark):
    # Made-up deliveries: 5 km in -7 minutes, digits beyond a double's, and a tie at the third place.
    texts = [("5", "-7 mins"), ("-5km", "-7"), ("0.00008335", "1"), ("12.3456789012345678", "60"), ("1.005km", "60 min")]
    raw = [(i, i, None, km, minutes, None) for i, (km, minutes) in enumerate(texts)]
    runs = cleaning.clean_deliveries(spark.createDataFrame(raw, schemas.RUNNER_ORDERS))
    assert [r.avg_speed for r in delivery.delivery_speeds(runs).collect()] == [-42.86, 42.86, 0.01, 12.35, 1.01]
    lines = spark.createDataFrame([(0, 1), (1, 1), (3, 2)], "order_id long, customer_id long")
    assert [tuple(r) for r in delivery.customer_avg_duration(lines, runs).collect()] == [(1, -7.0), (2, 60.0)]


def test_summaries_take_durations_with_many_digits(spark):
    raw = spark.createDataFrame([(1, 7, "2021-03-01 10:00:00", "2.5", "12.3456789 min", None)], schemas.RUNNER_ORDERS)
    runs = cleaning.clean_deliveries(raw)
    lines = spark.createDataFrame([(1, 5, 2, None, None, dt.datetime(2021, 3, 1, 9))], schemas.CUSTOMER_ORDERS)
    names = spark.createDataFrame([(2, "Vegetarian")], schemas.PIZZA_NAMES)
    assert orders.customer_order_summary(lines, names, runs).first().avg_dist == 12.0
    week = delivery.runner_weekly_deliveries(runs).first()
    assert (week.completed_km, week.avg_speed) == (2.5, 12.15)


def test_revenue_is_rounded_once(spark):
    lines = spark.createDataFrame([(1, 2, None, None)], "order_id long, pizza_id long, exclusions string, extras string")
    names = spark.createDataFrame([(2, "Vegetarian")], "pizza_id long, pizza_name string")
    raw = spark.createDataFrame([(1, 7, None, "0.016666", None, None)], schemas.RUNNER_ORDERS)
    runs = cleaning.clean_deliveries(raw)
    got = pricing.runner_revenue_with_distance(lines, names, runs).collect()
    assert [tuple(r) for r in got] == [(7, "$10.00")]


@pytest.mark.parametrize("at_once", [3, 2000])
def test_rows_are_repeated_in_chunks(spark, monkeypatch, at_once):
    monkeypatch.setattr(relational, "COPIES_AT_ONCE", at_once)
    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 20)], "k string, n long")
    assert {r.k: r["count"] for r in relational.repeat_rows(rows, "n").groupBy("k").count().collect()} == {"b": 1, "c": 20}
