"""Small invented feeds with answers worked out by hand.

The rows below are made up for the test. They pin behaviour that a check query could
share by mistake: duplicates after cleaning, the two success tests, half-to-even rounding,
NULL-skipping labels, per-row pricing of modifier pairs.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ovenbird.operators import cleaning, delivery, ingredients, loyalty, orders, pricing, ratings, scorecard
from ovenbird.sources import schemas

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def feeds(spark):
    mk = spark.createDataFrame
    menu = mk([(1, "sushi", 8), (2, "noodles", 11), (3, "soup", 5)], schemas.MENU)
    members = mk([("K", D(2021, 1, 10)), ("L", D(2021, 1, 28))], schemas.MEMBERS)
    sales = mk(
        [
            ("K", D(2021, 1, 3), 2), ("K", D(2021, 1, 3), 2), ("K", D(2021, 1, 3), 3), ("K", D(2021, 1, 10), 2),
            ("K", D(2021, 1, 16), 3), ("K", D(2021, 1, 17), 2), ("K", D(2021, 1, 20), 1),
            ("L", D(2021, 1, 31), 1), ("L", D(2021, 2, 1), 2), ("M", D(2021, 1, 5), 3),
        ],
        schemas.DINER_SALES,
    )
    names = mk([(1, "Meatlovers"), (2, "Vegetarian"), (3, "Seasonal")], schemas.PIZZA_NAMES)
    toppings = mk([(1, "Basil"), (2, "Cheese"), (3, "Ham"), (4, "Olives")], schemas.PIZZA_TOPPINGS)
    recipes = mk([(1, "2, 3"), (2, "1, 2, 4"), (3, "1")], schemas.PIZZA_RECIPES)
    runners = mk([(1, D(2021, 1, 1)), (2, D(2021, 1, 8)), (3, D(2021, 2, 2))], schemas.RUNNERS)
    customer_orders = mk(
        [
            (1, 11, 1, "", "", T(2021, 3, 1, 12, 0)),
            (1, 11, 1, "null", None, T(2021, 3, 1, 12, 0)),
            (1, 11, 2, "4", "", T(2021, 3, 1, 12, 0)),
            (2, 12, 1, "2, 3", "1, 2", T(2021, 3, 2, 18, 30)),
            (3, 11, 3, None, "2", T(2021, 3, 3, 23, 55)),
            (4, 13, 2, "", "null", T(2021, 3, 5, 12, 10)),
            (5, 13, 2, "", "", T(2021, 3, 5, 19, 0)),
            (6, 12, 1, "", "", T(2021, 3, 6, 19, 20)),
        ],
        schemas.CUSTOMER_ORDERS,
    )
    runner_orders = mk(
        [
            (1, 1, "2021-03-01 12:10:30", "6km", "20 minutes", ""),
            (2, 1, "2021-03-02 18:45:00", "7.5 km", "25mins", "null"),
            (3, 2, "2021-03-04 00:09:00", "10", "30", None),
            (4, 2, "null", "null", "null", "Customer Cancellation"),
            (5, 2, "2021-03-05 19:20:00", "4km", "12.5 min", "Delayed"),
        ],
        schemas.RUNNER_ORDERS,
    )
    raw = cleaning.clean_order_lines(customer_orders)
    lines = cleaning.dedupe_order_lines(raw)
    runs = cleaning.clean_deliveries(runner_orders)
    recipe = cleaning.recipe_toppings(recipes)
    mods = cleaning.order_modifiers(lines)
    return dict(menu=menu, members=members, sales=sales, names=names, toppings=toppings, recipes=recipes,
                runners=runners, raw=raw, lines=lines, runs=runs, recipe=recipe, mods=mods)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_restaurant_answers(feeds):
    s, m, mem = feeds["sales"], feeds["menu"], feeds["members"]
    assert rows(loyalty.customer_spend(s, m)) == [("K", "$62"), ("L", "$19"), ("M", "$5")]
    assert sorted(rows(loyalty.first_purchases(s, m))) == [("K", "noodles"), ("K", "soup"), ("L", "sushi"), ("M", "soup")]
    assert sorted(rows(loyalty.customer_product_rank(s, m))) == [
        ("K", "sushi", 1), ("L", "noodles", 1), ("L", "sushi", 1), ("M", "soup", 1)
    ]
    last = sorted(r[1] for r in rows(loyalty.last_premember_purchases(s, m, mem)))
    assert last == ["noodles", "noodles", "soup"]
    assert rows(loyalty.premember_totals(s, m, mem)) == [("K", 3, "$27")]
    assert rows(loyalty.loyalty_points(s, m)) == [("K", 700), ("L", 270), ("M", 50)]
    assert sorted(rows(loyalty.member_promo_points(s, m, mem))) == [("K", 590), ("L", 160)]


def test_cleaning_row_counts(feeds):
    assert feeds["raw"].count() == 8
    assert feeds["lines"].count() == 7
    assert feeds["recipe"].count() == 6
    assert feeds["mods"].count() == 10
    assert cleaning.order_modifiers_all(feeds["raw"]).count() == 11


def test_cleaning_is_idempotent(feeds):
    again = cleaning.clean_order_lines(feeds["raw"])
    assert sorted(rows(again), key=str) == sorted(rows(feeds["raw"]), key=str)
    assert cleaning.dedupe_order_lines(feeds["lines"]).count() == feeds["lines"].count()


def test_order_answers(feeds):
    lines, runs, names = feeds["lines"], feeds["runs"], feeds["names"]
    assert rows(orders.items_ordered(lines)) == [(7,)]
    assert rows(orders.unique_orders(lines)) == [(6,)]
    assert rows(orders.runner_deliveries(runs)) == [(1, 2), (2, 2)]
    changes = {r[0]: (r[1], r[2]) for r in rows(orders.customer_change_counts(lines, names, runs))}
    by_item = sum(r[2] for r in rows(orders.delivered_by_item(lines, names, runs)))
    assert sum(a + b for a, b in changes.values()) == by_item


def test_delivery_answers(feeds):
    lines, runs = feeds["lines"], feeds["runs"]
    assert rows(delivery.runner_success_rate(runs)) == [(1, 100.0), (2, 33.33)]
    assert rows(delivery.runner_signups(feeds["runners"])) == [(0, 2), (1, 1)]
    assert sorted(rows(delivery.runner_pickup_minutes(lines, runs))) == [(1, 12.0), (2, 14.0)]
    assert rows(delivery.customer_avg_duration(lines, runs)) == [(11, 23.0), (12, 25.0), (13, 12.0)]
    assert rows(delivery.delivery_duration_range(runs)) == [(17.5,)]
    assert rows(delivery.delivery_speeds(runs)) == [(1, 18.0), (1, 18.0), (2, 20.0)]


def test_ingredient_answers(feeds):
    lines, mods, tops, names, recipe = (feeds[k] for k in ("lines", "mods", "toppings", "names", "recipe"))
    assert rows(ingredients.top_extra(lines, tops)) == [("Cheese", 3)]
    assert rows(ingredients.top_exclusion(lines, tops)) == [("Cheese", 2)]
    labels = dict(rows(ingredients.order_item_labels(lines, tops, names).where("order_id = 2").select("order_id", "order_item")))
    assert labels[2] == "Meatlovers - Exclude Cheese,Cheese,Ham,Ham - Include Basil,Basil,Cheese,Cheese"
    extra = dict(rows(ingredients.order_extra_labels(lines, recipe, tops, names).where("order_id in (2, 6)")))
    assert extra == {2: "Meatlovers : 2xCheese,Basil", 6: "Meatlovers : "}
    counts = sorted(rows(ingredients.order_extra_counts(lines, tops, names).where("order_id in (2, 6)")), key=str)
    assert counts == sorted([(2, "Meatlovers", 1, "Basil"), (2, "Meatlovers", 1, "Cheese"), (6, "Meatlovers", 0, None)], key=str)


def test_restaurant_columns_and_rows(feeds):
    s, m, mem = feeds["sales"], feeds["menu"], feeds["members"]
    days = loyalty.customer_visit_days(s)
    assert days.dtypes == [("customer_id", "string"), ("num_visits", "bigint")]
    assert sorted(rows(days)) == [("K", 5), ("L", 2), ("M", 1)]
    top = loyalty.top_product(s, m)
    assert top.dtypes == [("most_purchased_item", "string"), ("times_purchased", "bigint")]
    assert rows(top) == [("noodles", 5)]
    first = loyalty.first_member_purchases(s, m, mem)
    assert first.dtypes == [("customer_id", "string"), ("first_purchased", "string"), ("order_date", "date")]
    assert sorted(rows(first)) == [("K", "noodles", D(2021, 1, 10)), ("L", "sushi", D(2021, 1, 31))]


def test_order_columns_and_rows(feeds):
    lines, runs, names = feeds["lines"], feeds["runs"], feeds["names"]
    items = orders.customer_item_counts(lines, names)
    assert items.dtypes == [("customer_id", "bigint"), ("pizza_name", "string"), ("orders_count", "bigint")]
    got = rows(items)
    assert [r[0] for r in got] == [11, 11, 11, 12, 13]
    assert sorted(got) == [
        (11, "Meatlovers", 1), (11, "Seasonal", 1), (11, "Vegetarian", 1), (12, "Meatlovers", 2), (13, "Vegetarian", 2)
    ]
    largest = orders.largest_delivery(lines, names, runs)
    assert largest.dtypes == [("customer_id", "bigint"), ("order_id", "bigint"), ("pizza_count", "bigint")]
    assert rows(largest) == [(11, 1, 2)]
    assert rows(orders.delivered_with_both_changes(lines, names, runs)) == [(12, 1)]


def test_volumes_come_in_order(feeds):
    hourly, daily = orders.hourly_volume(feeds["lines"]), orders.weekday_volume(feeds["lines"])
    assert hourly.dtypes == [("hr", "bigint"), ("orders", "bigint"), ("volume_of_pizzas", "double")]
    assert rows(hourly) == [(12, 3, 42.86), (18, 1, 14.29), (19, 2, 28.57), (23, 1, 14.29)]
    assert daily.dtypes == [("day_name", "string"), ("orders", "bigint"), ("volume_of_pizzas", "double")]
    got = rows(daily)
    assert [r[1] for r in got] == [2, 2, 1, 1, 1]
    assert sorted(got) == [
        ("Friday   ", 2, 28.57), ("Monday   ", 2, 28.57), ("Saturday ", 1, 14.29), ("Tuesday  ", 1, 14.29), ("Wednesday", 1, 14.29)
    ]


def test_preparation_time_by_size(feeds):
    """One-line orders waited 15 and 14 minutes, the two-line order 10.5; a delayed one is not completed."""
    prep = delivery.prep_time_by_size(feeds["lines"], feeds["runs"])
    assert prep.dtypes == [("pizza_count", "bigint"), ("avg_prep_time", "double")]
    assert sorted(rows(prep)) == [(1, 14.5), (2, 10.5)]


def test_standard_ingredients(feeds):
    got = ingredients.standard_ingredients(feeds["names"], feeds["recipe"], feeds["toppings"])
    assert rows(got) == [(1, "Meatlovers", "Cheese,Ham"), (2, "Vegetarian", "Basil,Cheese,Olives"), (3, "Seasonal", "Basil")]


def test_scorecard_has_every_runner(spark, feeds):
    rated = spark.createDataFrame([(1, 1, 4), (1, 1, 5), (2, 1, None)], "order_id bigint, runner_id bigint, rating int")
    card = scorecard.runner_scorecard(feeds["runners"], feeds["runs"], feeds["lines"], feeds["names"], rated)
    assert [kind for _, kind in card.dtypes] == [
        "bigint", "date", "bigint", "bigint", "double", "double", "bigint", "bigint", "double"
    ]
    assert sorted(rows(card)) == [
        (1, D(2021, 1, 1), 2, 2, 100.0, 12.0, 70, 2, 4.5),
        (2, D(2021, 1, 8), 3, 1, 33.33, 14.0, 10, 0, None),
        (3, D(2021, 2, 2), 0, 0, None, None, None, 0, None),
    ]


def test_pricing_answers(spark, feeds):
    lines, mods, runs, names, tops = (feeds[k] for k in ("lines", "mods", "runs", "names", "toppings"))
    assert rows(pricing.runner_revenue(lines, runs, names)) == [(1, "$70"), (2, "$10"), (None, "$12")]
    assert rows(pricing.runner_revenue_with_extras(lines, runs, names, tops)) == [(1, "$72"), (2, "$0"), (None, "$12")]
    assert rows(pricing.runner_revenue_with_distance(lines, names, runs)) == [(1, "$82.60"), (2, "$13.00")]
    rated = spark.createDataFrame([(1, 1, 4), (2, 1, 2)], "order_id bigint, runner_id bigint, rating int")
    report = {r.order_id: r.pizzas for r in pricing.delivery_report(mods, runs, rated).collect()}
    assert report == {1: 2, 2: 4}


def test_half_to_even_and_half_away_rounding(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (1005, 1000), (-1005, 1000)], "n long, d long")
    from ovenbird.functions.columns import rounded_ratio, rounded_ratio_half_even

    got = rows(df.select(rounded_ratio_half_even("n", "d"), rounded_ratio("n", "d", 2)))
    assert got == [(2.0, 2.5), (4.0, 3.5), (1.0, 1.01), (-1.0, -1.01)]


@pytest.mark.parametrize(
    "distance,duration",
    [("", "10"), ("5KM", "10"), ("5", "1h30m")],
)
def test_unparsable_measurements_fail(spark, distance, duration):
    bad = spark.createDataFrame([(9, 1, "2021-01-01 00:00:00", distance, duration, None)], schemas.RUNNER_ORDERS)
    with pytest.raises(Exception):
        cleaning.clean_deliveries(bad).collect()


def test_unparsable_id_list_fails(spark):
    bad = spark.createDataFrame([(1, 1, 1, "1,", None, T(2021, 1, 1))], schemas.CUSTOMER_ORDERS)
    with pytest.raises(Exception):
        cleaning.order_modifiers(bad).collect()


def test_zero_duration_on_completed_delivery_fails(spark):
    bad = spark.createDataFrame([(9, 1, "2021-01-01 00:10:00", "5", "0", None)], schemas.RUNNER_ORDERS)
    with pytest.raises(Exception):
        delivery.delivery_speeds(cleaning.clean_deliveries(bad)).collect()


def test_rating_rules(spark):
    subs = spark.createDataFrame(
        [
            (1, 10, 1, None, T(2021, 1, 1)),
            (1, 11, 1, 5, T(2021, 1, 1)),
            (2, 12, 1, 0, T(2021, 1, 2)),
            (3, 13, 1, 6, T(2021, 1, 3)),
            (4, None, 1, 3, T(2021, 1, 4)),
            (5, 14, None, 3, T(2021, 1, 5)),
            (6, 15, 2, 4, T(2021, 1, 6)),
        ],
        schemas.RATING_SUBMISSIONS,
    )
    accepted = ratings.number_ratings(ratings.accepted_ratings(subs))
    got = sorted(rows(accepted.select("rating_id", "order_id", "rating")))
    assert got == [(1, 10, None), (2, 11, 5), (3, 15, 4)]
    assert sorted(r[0] for r in rows(ratings.rejected_batches(subs))) == [2, 3, 4, 5]
    rules = sorted(r.rule for r in ratings.rating_batch_violations(subs).collect())
    assert rules == ["order_id_null", "rating_range", "rating_range", "runner_id_null"]


def test_heavily_copied_delivery_weighs_its_lines(spark, feeds):
    """One delivery row repeated 500 times counts 500 times, without changing the answer's form."""
    runs = feeds["runs"]
    copied = runs.where("order_id = 1").withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(499)))).drop("_c")
    many = runs.unionByName(copied)
    names, lines = feeds["names"], feeds["lines"]
    revenue = dict(rows(pricing.runner_revenue(lines, many, names)))
    assert revenue[1] == f"${22 * 500 + 48}"
    pickup = dict(rows(delivery.runner_pickup_minutes(lines, many)))
    assert pickup[1] == round((10.5 * 2 * 500 + 15) / 1001, 2)
    assert dict(rows(orders.runner_deliveries(many)))[1] == 501


def test_rounding_agrees_on_long_and_decimal_paths(spark):
    """Small values take the long path, huge ones the decimal path; both round the same way."""
    from ovenbird.functions.columns import rounded_units

    # The 2**60 numerators exceed the long path's bound; their results still fit a long.
    cases = [(1005, 1000), (-1005, 1000), (2**60 + 5, 2**20), (-(2**60) - 5, 2**20), (7, 3), (2, 3)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r[0] for r in df.select(rounded_units("n", "d")).collect()]
    want = []
    for n, d in cases:
        q = (200 * abs(n) + d) // (2 * d)
        want.append(q if n >= 0 else -q)
    assert got == want
