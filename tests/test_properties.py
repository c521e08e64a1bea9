"""Property tests on small generated tables."""

import datetime as dt
import os

from compare import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opticart.operators.changes import latest_per_key
from opticart.plans import analytics, reports
from opticart.sources.schema import TABLES
from opticart.sources.tables import TableSet, load_tables

BUYS = TABLES["buys_details"]
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
TIMES = [dt.datetime(2024, 1, 3, 10), dt.datetime(2024, 1, 4, 10)]

line = st.tuples(
    st.sampled_from([1, 2]), st.sampled_from([10, 11]), st.sampled_from(DAYS),
    st.sampled_from([None, "W1", "W2"]), st.sampled_from([None, "cash", "card"]),
    st.none(), st.sampled_from([None, 1, 2]), st.sampled_from(TIMES),
)
PROPS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


@PROPS
@given(rows=st.lists(line, min_size=1, max_size=12))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, BUYS.schema)
    got = sorted((tuple(r) for r in latest_per_key(df, list(BUYS.key)).collect()), key=_sort_key)
    want = {}
    for r in rows:
        k = r[:3]
        best = want.get(k)
        # newest recorded_at wins; ties go to the smallest remaining columns, nulls first
        if best is None or r[7] > best[7] or (r[7] == best[7] and _sort_key(r[3:7]) < _sort_key(best[3:7])):
            want[k] = r
    assert got == sorted(want.values(), key=_sort_key)


@PROPS
@given(rows=st.lists(line, min_size=1, max_size=12))
def test_rollup_subtotals_equal_their_details(spark, rows):
    product = spark.createDataFrame([(10, 5), (11, 7)], "product_id long, price int").select(
        "product_id", F.col("price").cast("decimal(10,2)").alias("price"))
    db = TableSet(spark, None, {"buys_details": spark.createDataFrame(rows, BUYS.schema), "product": product})
    out = analytics.quarterly_revenue_rollup(db).collect()
    details = [r for r in out if r.buy_quarter is not None]
    (grand,) = [r for r in out if r.buy_year is None]
    assert grand.lines == sum(r.lines for r in details) == len(rows)
    assert (grand.units or 0) == sum(r.units or 0 for r in details)


def test_reports_survive_repartitioning(spark):
    db = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    shuffled = db.replace(**{n: db[n].repartition(13) for n in ("buys_details", "product", "supplies_details")})
    for name in ("brand_profitability", "supplier_revenue_share", "seasonal_sellouts"):
        fn = reports.REPORTS[name]
        # Double sums may differ in the last bit with the summation order; compare within 1e-9.
        assert_same_rows(fn(shuffled).collect(), fn(db).collect(), ordered=True)


@PROPS
@given(pairs=st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=1, max_size=20))
def test_ratio_half_up_matches_decimal_rounding(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from opticart.functions.expressions import ratio_half_up

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, 38).alias("q")).collect()]
    want = [(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want
