"""Ready-to-run catalog change jobs over the change-request table.

Jobs that apply requests store the new catalog, the answer to each request and the
next free product key as one version, so a reader finds all three or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.plans import changes, validation
from ledgerline.plans import versions as version_plans
from ledgerline.session import fresh_path
from ledgerline.sources import files
from ledgerline.sources.tables import Tables


def _batch(spark: SparkSession, data_dir: str, next_key: int | None = None) -> changes.ChangeBatch:
    t = Tables(spark, data_dir)
    return changes.ChangeBatch(t.products, t.changes, t.users, next_key)


def validate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_changes(Tables(spark, data_dir).changes)


def screen_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.screen_changes(t.changes, t.users).select("change_id", "username", "access")


def change_outcomes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the batch and return the stored answer to each request.

    The next free key stands in the version log beside them.
    """
    versions = files.CatalogVersions(spark, root or fresh_path(spark, "catalog"))
    _publish(_batch(spark, data_dir), versions)
    return versions.outcomes(schemas.OUTCOMES)


def next_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the next free catalog key after applying the change batch."""
    batch = _batch(spark, data_dir)
    return spark.range(1).select(batch.following_key.cast("long").alias("next_key"))


def audit_changes(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """Append the batch's audit rows to the audit table and read that table back."""
    target = audit_path or fresh_path(spark, "audit")
    batch = _batch(spark, data_dir)
    files.append_rows(batch.audit, target)
    return spark.read.schema(schemas.AUDIT).parquet(target)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.audit_summary(_batch(spark, data_dir))


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch(spark, data_dir).versions


def _published(spark: SparkSession, catalog: DataFrame, label: str, root: str | None) -> DataFrame:
    """Publish ``catalog`` as a new version and return the published version."""
    versions = files.CatalogVersions(spark, root or fresh_path(spark, "catalog"))
    return versions.read(versions.publish(catalog, label=label))


def insert_products(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _published(spark, changes.insert_products(t.products, t.changes, t.users), "insert", root)


def update_products(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _published(spark, changes.update_products(t.products, t.changes, t.users), "update", root)


def delete_products(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _published(spark, changes.delete_products(t.products, t.changes, t.users), "delete", root)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after the whole batch (as a plan, nothing written)."""
    return _batch(spark, data_dir).catalog


def _publish(batch: changes.ChangeBatch, versions: files.CatalogVersions) -> int:
    """Store what the batch leaves as one version; return the next free key."""
    following = batch.next_free_key()
    versions.publish(batch.catalog, "batch", batch.outcomes, following)
    return following


def run_change_batch(
    spark: SparkSession,
    data_dir: str,
    catalog_root: str | None = None,
    audit_path: str | None = None,
    next_key: int | None = None,
) -> tuple[DataFrame, int]:
    """The whole write path: publish catalog, answers and next key, then append the audit rows.

    Returns the published catalog and the next free key.
    """
    batch = _batch(spark, data_dir, next_key)
    versions = files.CatalogVersions(spark, catalog_root or fresh_path(spark, "catalog"))
    following = _publish(batch, versions)
    files.append_rows(batch.audit, audit_path or fresh_path(spark, "audit"))
    return versions.read(), following


def apply_changes_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the write path into fresh folders and return the published catalog."""
    catalog, _ = run_change_batch(spark, data_dir)
    return catalog


def _daily(spark: SparkSession, data_dir: str, root: str | None) -> files.CatalogVersions:
    t = Tables(spark, data_dir)
    versions = files.CatalogVersions(spark, root or fresh_path(spark, "daily"))
    changes.apply_in_daily_batches(t.products, t.changes, t.users, versions)
    return versions


def apply_change_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the requests one UTC day at a time; returns the last day's catalog.

    With the ``root`` of an earlier run, it goes on with the first day not yet stored.
    """
    versions = _daily(spark, data_dir, root)
    return versions.read() if versions.latest() else Tables(spark, data_dir).products


def change_batch_outcomes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored answer to each request of the daily batches, and the next free key after its day."""
    return _daily(spark, data_dir, root).outcomes(schemas.BATCH_OUTCOMES)


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that undid another user's change by overwriting all fields of a product."""
    return changes.lost_updates(_batch(spark, data_dir))


def revoke_user_changes(
    spark: SparkSession, data_dir: str, users: tuple[str, ...] = ("admin",), root: str | None = None
) -> DataFrame:
    """The catalog as if ``users`` had been refused, published as a new version.

    Others' requests that end differently are listed in ``<root>/changed_outcomes``.
    """
    t = Tables(spark, data_dir)
    root = root or fresh_path(spark, "revoked")
    before = changes.ChangeBatch(t.products, t.changes, t.users)
    after = changes.ChangeBatch(t.products, t.changes, t.users, revoked=tuple(users))
    versions = files.CatalogVersions(spark, root)
    versions.publish(after.catalog, "revoked", after.outcomes, after.next_free_key())
    files.append_rows(changes.changed_outcomes(before, after), f"{root}/changed_outcomes")
    return versions.read()


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the change batch adds to, removes from and changes in the catalog."""
    batch = _batch(spark, data_dir)
    return version_plans.catalog_diff(batch.products, batch.catalog)


def restated_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past sales value by year and category, before and after the change batch."""
    t = Tables(spark, data_dir)
    batch = _batch(spark, data_dir)
    return version_plans.restated_sales_value(
        t.sales(), batch.products, batch.catalog, t.subcategories
    )


def ingest_change_requests(spark: SparkSession, path: str) -> DataFrame:
    """Readable change requests from a folder of JSON-lines files."""
    readable, _ = files.read_change_requests(spark, path)
    return readable
