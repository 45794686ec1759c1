"""Streaming jobs equal their batch counterparts, across stops and restarts.

Input files are written in several parts into a fresh folder so that each
``availableNow`` run sees new files, the way new data lands in production.
"""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerline.jobs import reports as report_jobs
from ledgerline.plans import changes as change_plans
from ledgerline.plans import sales as sales_plans
from ledgerline.plans.sales import consolidate_sales
from ledgerline.schemas import SALES_COLUMNS, SALES_YEARS
from ledgerline.sources.tables import Tables
from ledgerline.streaming import changes as change_streams


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _land(df, folder, part):
    df.write.mode("errorifexists").parquet(f"{folder}/part={part}")


def _thirds(changes):
    """Three parts of the requests in change_id order."""
    low, high = changes.approxQuantile("change_id", [1 / 3, 2 / 3], 0.0)
    return [
        changes.where(f"change_id <= {low}"),
        changes.where(f"change_id > {low} and change_id <= {high}"),
        changes.where(f"change_id > {high}"),
    ]


@pytest.mark.parametrize("arrival", [(0, 1, 2), (0, 2, 1), (2, 1, 0)])
def test_change_stream_equals_batch_in_any_arrival_order(spark, sf0001, workdir, arrival):
    t = Tables(spark, sf0001)
    parts = _thirds(t.changes)
    job = change_streams.CatalogStream(spark, f"{workdir}/out", t.products, t.users)
    appended = []
    for place, part in enumerate([*arrival, None]):
        if part is not None:  # the last run is a restart with nothing new
            _land(parts[part], f"{workdir}/in", place)
        stream = change_streams.change_stream(spark, f"{workdir}/in/*")
        job.start(stream, f"{workdir}/ck").awaitTermination()
        appended.append(job.audit.read().drop("batch_id"))

    batch = change_plans.ChangeBatch(t.products, t.changes, t.users)
    assert _rows(job.catalog()) == _rows(batch.catalog)
    assert _rows(job.outcomes()) == _rows(batch.outcomes)
    assert _rows(job.audit_rows()) == _rows(batch.audit)
    assert job.versions.latest()["next_key"] == batch.next_free_key()
    sizes = [x.count() for x in appended]
    assert sizes[-1] == sizes[-2] >= batch.audit.count()
    if arrival == (0, 1, 2):  # in order, each request is logged once
        assert sizes[-1] == batch.audit.count()


def test_repeated_change_batch_counts_once(spark, sf0001, workdir):
    t = Tables(spark, sf0001)
    parts = _thirds(t.changes)
    job = change_streams.CatalogStream(spark, workdir, t.products, t.users)
    for number, part in ((0, 0), (1, 2), (1, 2), (2, 1), (2, 1)):  # stopped before the commit
        job._apply(parts[part], number)
    batch = change_plans.ChangeBatch(t.products, t.changes, t.users)
    assert _rows(job.catalog()) == _rows(batch.catalog)
    assert _rows(job.outcomes()) == _rows(batch.outcomes)
    assert _rows(job.audit_rows()) == _rows(batch.audit)


def test_replayed_batch_is_read_once(spark, workdir):
    from ledgerline.streaming.batches import BatchFolders

    folders = BatchFolders(spark, workdir)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    second = spark.createDataFrame([(3, "c")], "k long, v string")
    folders.write(first, 0)
    folders.write(first, 0)  # the same batch written again after a restart
    folders.write(second, 1)
    got = sorted((r["batch_id"], r["k"], r["v"]) for r in folders.read().collect())
    assert got == [(0, 1, "a"), (0, 2, "b"), (1, 3, "c")]


@pytest.mark.parametrize(
    "module, step, job",
    [
        (sales_plans, "consolidate_sales", report_jobs.consolidate_sales),
    ],
)
def test_lines_are_not_sorted_to_be_written_by_year(spark, sf0001, monkeypatch, module, step, job):
    """Spark sorts them unless a task may write as many folders at once as there are years."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(setting, "0"), []
    run = getattr(module, step)

    def seeing(*args):
        seen.append(int(spark.conf.get(setting, "0")))
        return run(*args)

    monkeypatch.setattr(module, step, seeing)
    assert _rows(job(spark, sf0001)) == _rows(consolidate_sales(Tables(spark, sf0001).sales()))
    assert seen and min(seen) >= len(SALES_YEARS)
    assert spark.conf.get(setting, "0") == before
