"""Money rounding: half away from zero, exact ratios, per-year rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions.money import round_money, rounded_ratio


def _exact(num: str, den: str, digits: int):
    if Decimal(den) == 0:
        return None
    q = Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


def test_rounded_ratio_is_exact(spark):
    cases = [
        ("6604.02", "16624.35", 4),  # 0.39724969...: no double rounding up
        ("1.00", "8.00", 2),  # exactly 0.125 -> 0.13
        ("-1.00", "8.00", 2),  # -0.125 -> -0.13
        ("1.00", "-8.00", 2),
        ("5.00", "0.00", 2),
        ("0.00", "3.00", 4),
        ("123456789012.34", "3.00", 6),
    ]
    df = spark.createDataFrame(
        [(Decimal(n), Decimal(d)) for n, d, _ in cases], "n decimal(38,2), d decimal(38,2)"
    )
    for (n, d, digits), row in zip(cases, df.collect()):
        got = df.where((F.col("n") == row["n"]) & (F.col("d") == row["d"])).select(
            rounded_ratio(F.col("n"), F.col("d"), digits)
        ).first()[0]
        assert got == _exact(n, d, digits), (n, d, got)


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.0050"),), (Decimal("-1.0050"),), (Decimal("2.0049"),)], "x decimal(15,4)"
    )
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]
    # Three yearly subtotals of 1.005 give 3.03 when each is rounded first.
    yearly = sum(round_money(F.lit(Decimal("1.005"))) for _ in range(3))
    assert spark.range(1).select(yearly).first()[0] == Decimal("3.03")
