"""Plan properties: pushdown, pruning, no Python in the hot path, partition independence."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from hypothesis import strategies as st
from ledgerline.jobs import reports as report_jobs
from ledgerline.plans import reports
from ledgerline.plans.changes import ChangeBatch
from ledgerline.sources.tables import Tables


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_only_the_chosen_year_is_read(spark, sf0001):
    files = report_jobs.top_territories(spark, sf0001).inputFiles()
    assert any("sales_2017" in f for f in files)
    assert not any("sales_2015" in f or "sales_2016" in f for f in files)


def test_reports_read_only_needed_columns(spark, sf0001, capsys):
    plan = _plan(report_jobs.top_products(spark, sf0001), capsys)
    sales_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "OrderDate" in line]
    assert sales_schemas == []


def test_no_python_in_report_plans(spark, sf0001, capsys):
    for name in ("top_products", "monthly_value", "territory_rollup", "customer_summary", "order_totals"):
        plan = _plan(getattr(report_jobs, name)(spark, sf0001), capsys)
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert marker not in plan, (name, marker)


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001, capsys):
    plan = _plan(report_jobs.top_products_all_categories(spark, sf0001), capsys)
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = Tables(spark, odd)
    results = []
    for parts in (1, 7):
        sales = t.sales().repartition(parts)
        changes = t.changes.repartition(parts)
        batch = ChangeBatch(t.products, changes, t.users)
        results.append(
            (
                Counter(map(tuple, reports.top_products(sales, t.products, t.subcategories).collect())),
                Counter(map(tuple, reports.monthly_value(sales, t.products).collect())),
                Counter(map(tuple, batch.outcomes.collect())),
            )
        )
    assert results[0] == results[1]


def _expected_date(text):
    """Plain-Python reading of the order-date rule."""
    if text is None:
        return None
    body = text.strip(" ")
    parts = body.split("/")
    if len(parts) != 3:
        return None
    month, day, year = parts
    if not (1 <= len(month) <= 2 and 1 <= len(day) <= 2 and len(year) == 4):
        return None
    if not (month.isdigit() and day.isdigit() and year.isdigit()):
        return None
    try:
        return dt.date(int(year), int(month), int(day))
    except ValueError:
        return None


date_texts = st.one_of(
    st.builds(
        lambda m, d, y, pad_m, pad_d, lead, trail: f"{' ' * lead}{m:0{pad_m}d}/{d:0{pad_d}d}/{y}{' ' * trail}",
        st.integers(0, 14),
        st.integers(0, 33),
        st.sampled_from([2014, 2015, 2016, 2017, 16, 20160]),
        st.integers(1, 2),
        st.integers(1, 2),
        st.integers(0, 2),
        st.integers(0, 2),
    ),
    st.sampled_from(["", "junk", "2016-03-04", "6/15/16", "13/5/2016", "2/30/2016", None]),
)
