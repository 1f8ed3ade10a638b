"""Keys that stay the same over several loads of invented customers and products."""

from __future__ import annotations

import datetime as dt

from starloom.plans.key_store import keep_dimension_keys


def test_keys_stay_and_are_never_given_again(spark, tmp_path):
    day = lambda year: dt.date(year, 1, 1)

    def load(customers, products, year):
        found = keep_dimension_keys(
            spark.createDataFrame([(c,) for c in customers], "cst_id int"),
            spark.createDataFrame(products, "prd_key string, prd_start_dt date"), str(tmp_path), day(year))
        return {(r["dimension"], r["natural_key"]): (r["surrogate_key"], r["first_load"].year) for r in found.collect()}

    first = load([10, 9, 9, None], [("AA-BB-Z", day(2020)), ("CC-DD-A", day(2020)), ("XX", None), (None, None)], 2021)
    assert first == {("customer", "9"): (1, 2021), ("customer", "10"): (2, 2021),
                     ("product", "XX"): (1, 2021), ("product", "CC-DD-A"): (2, 2021), ("product", "AA-BB-Z"): (3, 2021)}
    # Customer 10 is no longer delivered, and customer 1 is new.
    second = load([9, 1], [("CC-DD-A", day(2021)), ("AA-BB-C", day(2019)), ("AA-BB-C", day(2022))], 2022)
    assert second == first | {("customer", "1"): (3, 2022), ("product", "AA-BB-C"): (4, 2022)}
    assert load([9, 1], [("AA-BB-C", day(2019))], 2023) == second
    assert load([], [], 2024) == second
