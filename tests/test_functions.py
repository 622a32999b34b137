import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelcalc import params
from parcelcalc.functions import (
    customer_number,
    customer_problem,
    identifier,
    is_valid_customer,
    normalize_code,
    procedure_of,
    round_half_even,
    round_significant,
    strip_text,
)


def test_month_keys_shift_across_years():
    ref = dt.date(2024, 5, 1)
    assert [params.month_key(ref, k) for k in (0, -1, -5, -12, 8)] == [202405, 202404, 202312, 202305, 202501]
    assert params.closed_months(dt.date(2026, 7, 1)).keys[0] == 202507
    assert params.closed_months(dt.date(2026, 7, 1)).keys[-1] == 202606
    assert params.weight_months(dt.date(2026, 7, 1)).last_day == dt.date(2026, 8, 31)


def test_reference_date_must_be_first_of_month():
    with pytest.raises(ValueError):
        params.as_date("2026-07-02")


def test_unknown_product_is_rejected_and_case_ignored():
    assert params.product("PaKeT").cost_product_ids == (1,)
    assert params.product("warenpost").cost_product_ids == (34, 35)
    with pytest.raises(ValueError):
        params.product("brief")


def test_normalize_code(spark):
    values = ["123", "-5", "+7", "12345678901", "0", "", "   ", " 12", None, "0000000000", "-0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", normalize_code("v").alias("n")).collect())
    assert got["123"] == "0000000123"
    assert got["-5"] == "-000000005"
    assert got["+7"] == "+000000007"
    assert got["12345678901"] == "12345678901"
    assert got["0"] == " " and got[""] == " " and got["   "] == " " and got["0000000000"] == " "
    assert got[" 12"] == "0000000 12"
    assert got[None] is None
    assert got["-0"] == "-000000000"


def test_round_significant(spark):
    df = spark.createDataFrame([(v,) for v in (1250, 1350, 995, 7, -1250, 0, -7, 99, 12)], "v long")
    got = dict(df.select("v", round_significant("v").alias("r")).collect())
    assert got == {1250: 1200, 1350: 1400, 995: 1000, 7: 7, -1250: -1000, 0: 0, -7: -7, 99: 99, 12: 12}


def test_round_half_even_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,), (None,)], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got[0] == 1.01 and got[1] == 2.5 and got[2] == 0.12 and got[3] is None
    assert df.select(round_half_even("v", 0)).collect()[1][0] == 2.0


def test_customer_checks(spark):
    # Made-up customer texts covering each rule.
    values = [None, "", "  ", "12a", "4999999999", "5000000000", " 7000000000 ", "7000000001", "0005000000001", "99999999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", is_valid_customer("v").alias("ok"), customer_problem("v").alias("why")).collect()
    got = {r.v: (r.ok, r.why) for r in rows}
    assert got[None] == (False, "null")
    assert got[""] == (False, "leer") and got["  "] == (False, "leer")
    assert got["12a"] == (False, "nicht_numerisch")
    assert got["4999999999"] == (False, "ausserhalb")
    assert got["5000000000"] == (True, None)
    assert got[" 7000000000 "] == (True, None)
    assert got["7000000001"] == (False, "ausserhalb")
    assert got["0005000000001"] == (True, None)
    assert got["99999999999999999999999"] == (False, "ausserhalb")


def test_strip_identifier_and_procedure(spark):
    df = spark.createDataFrame([("  a b\t", "5001234567", "0040000003", 20, "50012345670101"),
                                ("   ", None, "x", None, "5001")], "s string, e string, v string, p int, a string")
    rows = df.select(strip_text("s").alias("s"), identifier("e", "v", "p").alias("i"), procedure_of("a").alias("v")).collect()
    assert rows[0].s == "a b" and rows[1].s == ""
    assert rows[0].i == "5001234567-0040000003-20" and rows[1].i == "-x-"
    assert rows[0].v == "01" and rows[1].v is None


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "v string")
    plan = df.select(normalize_code("v"), customer_problem("v"), round_significant(F.lit(5))).__getattribute__("_jdf").queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_customer_number_is_null_unless_all_digits(spark):
    texts = [" 0050 ", "000", "12a", "", None, "9" * 30]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in rows.select("i", customer_number("t").alias("n")).orderBy("i").collect()]
    assert got[:5] == [50, 0, None, None, None] and got[5] > params.CUSTOMER_MAX
