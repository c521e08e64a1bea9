import datetime as dt

from pyspark.sql import functions as F

from opticart.functions import expressions as X


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def _d(text):
    return F.to_date(F.lit(text))


def test_shift_months_keeps_month_ends(spark):
    d = _d
    assert _one(spark, X.shift_months(d("2025-11-30"), -3)) == dt.date(2025, 8, 31)
    assert _one(spark, X.shift_months(d("2024-02-29"), 12)) == dt.date(2025, 2, 28)
    assert _one(spark, X.shift_months(d("2025-01-15"), -3)) == dt.date(2024, 10, 15)


def test_previous_quarter_of_january(spark):
    start, end = X.previous_quarter_bounds("2026-01-15")
    assert (_one(spark, start), _one(spark, end)) == (dt.date(2025, 10, 1), dt.date(2026, 1, 1))


def test_completed_years_on_birthdays(spark):
    def age(dob, on):
        return _one(spark, X.completed_years(_d(dob), on))

    assert age("1996-01-15", "2026-01-15") == 30
    assert age("1996-01-16", "2026-01-15") == 29
    assert age("1996-02-29", "2026-02-28") == 29
    assert age("1996-02-29", "2026-03-01") == 30


def test_folding_rules(spark):
    df = spark.createDataFrame([(" Credit  Card ", "F"), ("credit card", " female "), (None, ""), ("", "X")], "m string, g string")
    rows = df.select(X.fold_payment_method(F.col("m")).alias("m"), X.fold_gender(F.col("g")).alias("g")).collect()
    assert [(r.m, r.g) for r in rows] == [("credit card", "F"), ("credit card", "F"), ("unknown", "unknown"), ("unknown", "other")]


def test_leading_number_and_labels(spark):
    assert _one(spark, X.leading_number(F.lit("2 years"))) == 2.0
    assert _one(spark, X.leading_number(F.lit("lifetime"))) is None
    assert _one(spark, X.quarter_label(F.to_date(F.lit("2024-05-02")))) == "2024-Q2"
    assert _one(spark, X.quarter_label(F.to_date(F.lit("2024-05-02")), " ")) == "2024 Q2"
    assert _one(spark, X.season(F.to_date(F.lit("2024-12-02")))) == "Winter"
