"""Column expressions: text cleanup, calendar and money."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martlet.functions.calendar import calendar_date_key, utc_day, whole_days_between
from martlet.functions.money import cents_half_even, percent
from martlet.functions.text import ascii_fold, is_ascii_digits, long_id, short_id, title_after_non_letter


def _one(spark, value, fn, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("v")).alias("o")).first()["o"]


def test_title_after_non_letter(spark):
    cases = {"la_cuisine": "La_Cuisine", "not found": "Not Found", "FASHIO": "Fashio",
             "1st_ab": "1St_Ab", "": "", None: None}
    for raw, want in cases.items():
        assert _one(spark, raw, title_after_non_letter) == want


def test_ascii_fold_rule_table(spark):
    assert _one(spark, "ÀÉÎÕÜçñÿ Łódź Œuvre Æsir", ascii_fold) == "AEIOUcny Lodz OEuvre AEsir"


def test_digits_only(spark):
    values = ["01234", "0123-4", "12a", " 123", "", "١٢٣"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_ascii_digits(F.col("v"))).collect()]
    assert got == [True, False, False, False, False, False]


def test_short_ids_are_half_as_long_and_give_the_text_back(spark):
    # Made-up ids: only the first is one of 32 lower-case hex digits.
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef" * 2 + "\n", "sixteen letters!", "ab", "ção", "", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("short", short_id(F.col("id")))
    rows = df.select("short", long_id(F.col("short")).alias("back")).collect()
    assert [r["back"] for r in rows] == ids
    assert len(rows[0]["short"]) == 16
    assert len({r["short"] and bytes(r["short"]) for r in rows}) == len(ids)


def test_calendar_helpers(spark):
    from support import ts
    df = spark.createDataFrame([(ts("2018-01-01 12:00:00"), ts("2018-01-03 00:00:00")),
                                (ts("2014-12-31 23:59:59"), ts("2014-12-30 00:00:00"))],
                               "a timestamp, b timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = df.select(utc_day(F.col("a")), calendar_date_key(F.col("a")),
                         whole_days_between(F.col("a"), F.col("b"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(rows[0]) == (dt.date(2018, 1, 1), 20180101, 1)
    assert tuple(rows[1]) == (dt.date(2014, 12, 31), None, -2)


def test_money_helpers(spark):
    df = spark.createDataFrame([(Decimal("1.025"), Decimal("1.035"))], "a decimal(10,3), b decimal(10,3)")
    row = df.select(cents_half_even(F.col("a")), cents_half_even(F.col("b")),
                    percent(F.lit(1), F.lit(0)), percent(F.lit(1), F.lit(4))).first()
    assert tuple(row) == (Decimal("1.02"), Decimal("1.04"), None, 25.0)


def test_title_counts_accented_letters_as_letters(spark):
    assert _one(spark, "été_x", title_after_non_letter) == "Été_X"
    assert _one(spark, "ÉCOLE-d'été", title_after_non_letter) == "École-D'Été"


def test_ascii_fold_leaves_other_scripts_alone(spark):
    # Made-up city names mixing scripts.
    assert _one(spark, "東京 Café", ascii_fold) == "東京 Cafe"
    assert _one(spark, "  Zürich  ", ascii_fold) == "  Zurich  "
