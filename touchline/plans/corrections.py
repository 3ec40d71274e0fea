"""Upsert batches of result updates into the serving snapshot. Batches are cumulative and order-independent."""

from pyspark.sql import DataFrame

from touchline.operators.changes import apply_changes
from touchline.operators.snapshot import compare_snapshots
from touchline.plans.incremental import Ledger
from touchline.plans.serving import SNAPSHOT_OUTPUT, load_snapshot, save_snapshot
from touchline.sources.formats import read_recipe
from touchline.sources.versions import VersionedFolder

_UPSERT_TAG_PREFIX = "upsert-of-"


def upsert_snapshot(
    results: DataFrame, updates: DataFrame, goals: DataFrame, output_dir: str
) -> DataFrame:
    """Apply a batch of updates to the serving snapshot using the snapshot's recipe, and return the per-team diff.

    The first batch after a snapshot build initialises the incremental state from the `results` and `goals` that the
    snapshot was built from. Later batches update that state.
    """
    spark = results.sparkSession
    old_snapshot = load_snapshot(spark, output_dir)
    version = VersionedFolder(spark, f"{output_dir}/{SNAPSHOT_OUTPUT}").latest()
    lineage_tag = (
        version.tag
        if version.tag.startswith(_UPSERT_TAG_PREFIX)
        else f"{_UPSERT_TAG_PREFIX}{version.number}"
    )
    ledger = Ledger(
        spark,
        f"{output_dir}/snapshot_state/{lineage_tag}",
        read_recipe(spark, version),
        with_rows=False,
    )
    ledger.start_from(results, goals)
    ledger.correct(updates)
    new_snapshot = save_snapshot(
        apply_changes(old_snapshot, ledger.snapshot_revisions(), ["team"]),
        output_dir,
        ledger.recipe,
        lineage_tag,
    )
    return compare_snapshots(old_snapshot, new_snapshot)
