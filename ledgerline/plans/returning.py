"""Who will buy again next year: a model of past customers, split by time.

The model learns from the years before the one in question. Each of them is looked at
as that year would have been then: facts from earlier years only, and whether the
customer came back. So nothing from the year itself, or later, can leak in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.sales import with_order_date
from ledgerline.schemas import SALES_YEARS

# Facts about a customer before a year, as the model sees them.
FACTS = ["lines", "orders", "lines_a_year", "months_away"]


def customer_years(sales: DataFrame) -> DataFrame:
    """Per customer and year: lines, orders and the last readable order date.

    This is the only pass over the sales; all else works on a row per customer and year.
    """
    dated = with_order_date(sales).where(F.col("CustomerKey").isNotNull())
    orders = dated.groupBy("CustomerKey", "SalesYear", "OrderNumber").agg(
        F.count(F.lit(1)).alias("lines"), F.max("order_date").alias("last_order")
    )
    return orders.groupBy("CustomerKey", "SalesYear").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.max("last_order").alias("last_order"),
    )


def _facts_before(history: DataFrame, year: int) -> DataFrame:
    """The facts known at the start of ``year``, for everyone who bought before it."""
    past = history.where(F.col("SalesYear") < year).groupBy("CustomerKey").agg(
        F.sum("lines").alias("_lines"),
        F.sum("orders").alias("_orders"),
        F.max("SalesYear").alias("_year"),
        F.max("last_order").alias("_last"),
    )
    # Without a readable date the order counts as one from the middle of its year.
    last = F.coalesce("_last", F.make_date("_year", F.lit(7), F.lit(1)))
    away = F.months_between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), last)

    def log(x: Column) -> Column:
        return F.log1p(x.cast("double"))

    return past.select(
        "CustomerKey",
        log(F.col("_lines")).alias("lines"),
        log(F.col("_orders")).alias("orders"),
        log(F.col("_lines") / (year - min(SALES_YEARS))).alias("lines_a_year"),
        log(F.greatest(away, F.lit(0.0))).alias("months_away"),
    )


def returning_customers(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """CustomerKey and the ``probability`` of a sale in ``year``, for all earlier buyers.

    ``year`` follows at least one year of sales. Sales of the year itself, or later ones,
    aren't read. Where the years before show nobody who came back, or nobody who didn't,
    all get the same probability: the share that came back, with one more of each kind.
    """
    if not min(SALES_YEARS) < year <= max(SALES_YEARS) + 1:
        raise ValueError(f"no sales before {year}, or none in the year before it")
    history = customer_years(sales.where(F.col("SalesYear") < year)).checkpoint()
    examples = reduce(
        DataFrame.union,
        [
            _facts_before(history, seen)
            .join(history.where(F.col("SalesYear") == seen).select("CustomerKey", F.lit(1.0).alias("label")), "CustomerKey", "left")
            .fillna(0.0, ["label"])
            for seen in range(min(SALES_YEARS) + 1, year)
        ],
        _facts_before(history, year).where("false").withColumn("label", F.lit(0.0)),
    )
    asked = _facts_before(history, year).join(
        customers.select("CustomerKey"), "CustomerKey", "left_semi"
    )
    seen, back = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if back in (0, seen):
        return asked.select("CustomerKey", F.lit((back + 1) / (seen + 2)).alias("probability"))
    vectors = VectorAssembler(inputCols=FACTS, outputCol="features")
    model = LogisticRegression(regParam=0.01).fit(vectors.transform(examples))
    scored = model.transform(vectors.transform(asked))
    return scored.select("CustomerKey", vector_to_array("probability")[1].alias("probability"))
