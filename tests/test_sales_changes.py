"""The change feed of order lines: screening, merging, and a warehouse that follows it."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import screening as SC
from starloom.session import warehouse_root
from starloom.sources.feeds import DELIVERIES, DELIVERY_SCHEMA, FEED_SCHEMAS, feed_path, read_feed
from starloom.sources.tables import drop_name, full_refresh, read_table, replace_parts
from starloom.streaming import changes as CH
from tests.compare import normalize

AS_OF = dt.date(2026, 1, 1)
LOADED = dt.datetime(2026, 1, 1, 6, 30)
DAY = dt.date(2025, 3, 1)


def delivery(seq, order, line, amount=10, quantity=1, price=None, deleted=None, product="P", date="20250301"):
    """One made-up record of the change feed."""
    if deleted:
        return (seq, None, True, order, line, None, None, None, None, None, None, None, None)
    return (seq, None, deleted, order, line, product, 1, date, DAY, None, amount, quantity, price)


# ---------------------------------------------------------------- screening

def test_reasons_are_judged_without_size_limits(spark):
    """Made-up lines at both sides of every limit."""
    wide = Decimal("99999999.99")
    lines = [
        ("fits", "SO1", "P", "20250101", 2_147_483_647, 0, None),
        ("fits", "SO1", "P", None, None, None, None),
        ("fits", "SO1", "P", "nonsense", -5, 0, None),
        ("fits", "S" * 50, "P", "20250101", 5, 1, wide),
        ("fits", "SO1", "P", "20250101", 99_999_999, 1, Decimal("0.00")),
        ("fits", "SO1", "P", "20250101", 1, 21, Decimal("99999999.99")),
        ("amount_out_of_range", "SO1", "P", "20250101", 1, 22, wide),
        ("amount_out_of_range", "SO1", "P", "20250101", 1, -22, wide),
        ("price_out_of_range", "SO1", "P", "20250101", 100_000_000, 1, None),
        ("price_out_of_range", "SO1", "P", "20250101", -100_000_000, 1, None),
        ("missing_key", None, "P", "20250101", 5, 1, None),
        ("missing_key", "SO1", None, "20250101", 5, 1, None),
        ("text_too_long", "S" * 51, "P", "20250101", 5, 1, None),
        ("text_too_long", "SO1", "P", " " * 51, 5, 1, None),
        ("missing_key,text_too_long", None, "P" * 51, "20250101", 5, 1, None),
    ]
    df = spark.createDataFrame(lines, "expected string, sls_ord_num string, sls_prd_key string, sls_order_dt string, "
                                      "sls_sales int, sls_quantity int, sls_price decimal(10,2)")
    for r in df.select("*", SC.rejection_reasons().alias("reasons")).collect():
        assert (",".join(r["reasons"]) or "fits") == r["expected"], r


def test_cancellations_are_never_rejected(spark):
    df = spark.createDataFrame([delivery(1, "SO1", 1, deleted=True), delivery(2, "SO2", 1, product=None)], DELIVERY_SCHEMA)
    none = spark.createDataFrame([], FEED_SCHEMAS["crm_sales_details"])
    assert [(r["feed"], r["dlv_seq"], r["reason"]) for r in SC.rejected_lines(none, df).collect()] == [
        ("changes", 2, "missing_key")]
    assert [r["dlv_seq"] for r in SC.accepted_deliveries(df).collect()] == [1]


def test_quarantine_job_splits_every_row(spark, data_dir):
    """Rejected and accepted lines together are all lines."""
    folder = f"{data_dir}/odd"
    rejected = jobs.quarantine_sales_lines(spark, folder)
    assert rejected.columns == SC.REJECTED_COLUMNS
    bad = rejected.where("feed = 'changes'").select("dlv_seq").distinct().count()
    total = read_feed(spark, feed_path(folder, DELIVERIES), DELIVERY_SCHEMA).count()
    assert bad > 0 and spark.table("screened.order_line_deliveries").count() == total - bad
    assert spark.table("quarantine.order_lines").count() == rejected.count()


# ------------------------------------------------------------------ merging

def current(records: list[tuple]) -> dict[tuple, int]:
    """Delivery number of every line that is not gone."""
    latest: dict[tuple, tuple] = {}
    for r in records:
        if r[5] is None and not r[2]:
            continue  # rejected: no product
        if r[3:5] not in latest or latest[r[3:5]][0] < r[0]:
            latest[r[3:5]] = r
    return {key: r[0] for key, r in latest.items() if not r[2]}


def test_older_records_read_later_revive_nothing(spark, scratch_dir):
    batches = [
        [delivery(5, "SO1", 1, deleted=True), delivery(3, "SO2", 1, amount=30)],
        [delivery(4, "SO1", 1), delivery(2, "SO2", 1, amount=20)],
        [delivery(6, "SO2", 1, amount=None, quantity=None), delivery(7, "SO10", 1)],
        [delivery(8, "SO1", 1, amount=80)],
    ]
    expected = [{("SO2", 1): 30}, {("SO2", 1): 30}, {("SO2", 1): None, ("SO10", 1): 10},
                {("SO2", 1): None, ("SO10", 1): 10, ("SO1", 1): 80}]
    for records, lines in zip(batches, expected):
        CH.merge_changes(spark.createDataFrame(records, DELIVERY_SCHEMA), scratch_dir)
        found = CH.current_lines(CH.order_line_changes(spark, scratch_dir)).collect()
        assert {(r["sls_ord_num"], r["sls_line_num"]): r["sls_sales"] for r in found} == lines


def test_any_split_into_batches_gives_the_same_lines(spark, scratch_dir):
    rng = random.Random(4)
    records = [delivery(seq, f"SO{rng.choice([9, 98, 990, 99000])}", rng.randint(1, 3), deleted=rng.choice([None, False, True]),
                        product=rng.choice(["P", "P", "P", None])) for seq in range(200)]
    rng.shuffle(records)
    for start in (0, 70, 140, 70):  # one batch comes twice, as after a stop
        CH.merge_changes(spark.createDataFrame(records[start:start + 70], DELIVERY_SCHEMA), scratch_dir)
    found = CH.current_lines(CH.order_line_changes(spark, scratch_dir)).collect()
    assert {(r["sls_ord_num"], r["sls_line_num"]): r["dlv_seq"] for r in found} == current(records)


def test_stream_job_matches_one_pass_over_the_feed(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = jobs.stream_sales_changes(spark, folder)
    records = SC.accepted_deliveries(read_feed(spark, feed_path(folder, DELIVERIES), DELIVERY_SCHEMA)).collect()
    latest = {}
    for r in sorted(records, key=lambda r: r["dlv_seq"]):
        latest[r["sls_ord_num"], r["sls_line_num"]] = r
    expected = [tuple(r[c] for c in found.columns) for r in latest.values() if not r["dlv_deleted"]]
    assert normalize(found.collect()) == normalize(expected)
    assert normalize(jobs.stream_sales_changes(spark, folder).collect()) == normalize(expected)


# ------------------------------------------------------------- stored parts

def test_replacing_parts_keeps_the_files_of_others(spark, scratch_dir):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, letter string")
    full_refresh(table, scratch_dir, "parts", "letters", F.col("letter"))
    files = lambda part: set(read_table(spark, scratch_dir, "parts", "letters", [part]).inputFiles())
    kept = files("a")
    changed = read_table(spark, scratch_dir, "parts", "letters", ["b", "c"]).where("letter = 'c'").withColumn("n", F.lit(30))
    replace_parts(changed, scratch_dir, "parts", "letters", F.col("letter"), ["b", "c"])
    rows = {(1, "a"), (30, "c")}
    assert files("a") == kept
    assert {tuple(r) for r in read_table(spark, scratch_dir, "parts", "letters").collect()} == rows
    assert {tuple(r) for r in spark.table("parts.letters").collect()} == rows
    replace_parts(changed.limit(0), scratch_dir, "parts", "letters", F.col("letter"), ["a", "c"])
    assert spark.table("parts.letters").count() == 0 and spark.table("parts.letters").columns == ["n", "letter"]


# --------------------------------------------------------- live warehouse

def test_views_give_the_rows_of_the_star(spark, data_dir):
    source = f"{data_dir}/odd"
    jobs.publish_gold(spark, source, AS_OF, materialize=False)
    for view, job in {"dim_customers": jobs.dim_customers, "dim_products": jobs.dim_products, "fact_sales": jobs.fact_sales,
                      "report_customers": jobs.customer_report, "report_products": jobs.product_report}.items():
        shown, expected = spark.table(view), job(spark, source)
        assert shown.columns == expected.columns
        assert normalize(shown.collect()) == normalize(expected.collect()), view


def test_incremental_refresh_job(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = {r["month"]: tuple(r)[1:] for r in jobs.refresh_incremental(spark, folder).collect()}
    fact = jobs.fact_sales(spark, folder)
    before = {r[0]: r[1] for r in fact.groupBy(F.trunc("order_date", "month")).count().collect()}
    assert {m: v[0] for m, v in found.items() if v[0]} == before
    after = spark.table("fact_sales").count()
    assert sum(v[1] for v in found.values()) == after != fact.count()
    again = {r["month"]: tuple(r)[1:] for r in jobs.refresh_incremental(spark, folder).collect()}
    assert again == found


def test_changes_apply_in_a_session_that_merged_nothing(spark, data_dir):
    """A catalog may end with its session, while the merged table and the stream's progress stay."""
    folder = f"{data_dir}/odd"
    jobs.load_silver(spark, folder)
    lines = jobs.stream_sales_changes(spark, folder)
    drop_name(spark, "changes.order_lines", "none")
    jobs.apply_sales_changes(spark, folder)
    sales = read_table(spark, warehouse_root(spark), "silver", "crm_sales_details")
    changed = lines.select("sls_ord_num").distinct()
    assert sales.join(changed, "sls_ord_num", "left_semi").count() == lines.count() > 0
