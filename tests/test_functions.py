
from contrail.functions import (
    delay_bucket,
    normalize_code,
    parse_int_text,
    parse_timestamp,
    ratio_rounded,
    strip_spaces,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_int_text(spark):
    cases = {
        "12": 12, " 12 ": 12, "12.7": 12, "-10.6": -10, "+5": 5, "12.": 12, "\t7\t": 7,
        ".5": None, "n/a": None, "": None, None: None, "1e3": None, "99999999999": None,
        "0": 0, "007": 7,
    }
    for text, want in cases.items():
        assert one(spark, parse_int_text("v"), text) == want, text


def test_parse_timestamp_is_strict(spark):
    good = one(spark, parse_timestamp("v", "yyyy-MM-dd HH:mm:ss"), "2026-06-01 08:00:00")
    assert good is not None
    for bad in ["2026-6-01 08:00:00", " 2026-06-01 08:00:00", "2026-06-01T08:00:00",
                "2026-06-01 08:00:00Z", "2026-02-30 08:00:00", "TBD", None]:
        assert one(spark, parse_timestamp("v", "yyyy-MM-dd HH:mm:ss"), bad) is None, bad


def test_trim_removes_only_spaces(spark):
    assert one(spark, strip_spaces("v"), "  a b ") == "a b"
    assert one(spark, strip_spaces("v"), "\ta\t") == "\ta\t"
    assert one(spark, normalize_code("v"), " nrx ") == "NRX "


def test_ratio_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(41, 40), (-41, 40), (1, 8), (-1, 1000), (2, 3), (5, 0), (None, 3)], "n long, d long"
    )
    got = [r["r"] for r in df.select(ratio_rounded("n", "d", 2).alias("r")).collect()]
    assert got == [1.03, -1.03, 0.13, 0.0, 0.67, None, None]
    # No negative zero.
    assert str(got[3]) == "0.0"
    # Exact even where the double of the ratio sits just below the half.
    big = spark.createDataFrame([(1000001 * 5 - 1, 2000000)], "n long, d long")
    exact = (1000001 * 5 - 1) / 2000000
    assert big.select(ratio_rounded("n", "d", 4).alias("r")).first()["r"] == round(exact, 4)


def test_delay_bucket_boundaries(spark):
    df = spark.createDataFrame(
        [("CANCELLED", 99), ("ON_TIME", -1), ("ON_TIME", 0), ("ON_TIME", 15), ("DELAYED", 16),
         ("DELAYED", 60), ("DELAYED", 61), (None, 5)],
        "status string, delay_min int",
    )
    got = [r["b"] for r in df.select(delay_bucket().alias("b")).collect()]
    assert got == ["Cancelled", "Early", "On time (<=15m)", "On time (<=15m)",
                   "Delayed (16-60m)", "Delayed (16-60m)", "Delayed (60m+)", "On time (<=15m)"]
