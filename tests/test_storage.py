import json
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    stopping_at_commit,
)
from touchline.concurrency import run_concurrently
from touchline.operators.changes import DELETED
from touchline.schemas import SNAPSHOT_SCHEMA
from touchline.settings import RETAINED_VERSIONS
from touchline.sources.formats import (
    read_csv,
    read_keyed_snapshot,
    read_snapshot,
    write_csv,
    write_snapshot,
)
from touchline.sources.scratch import (
    release_materialized,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from touchline.sources.store import TableSpec, TableStore
from touchline.sources.versions import VersionedFolder, publish, read_published

# Synthetic strings that often get corrupted in CSV and JSON round trips.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    '"',
    '""',
    '"a"',
    " a ",
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#",
    "\0",
    "x" * 20_000,
]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.text(), st.floats(allow_nan=False)), min_size=30, max_size=60)
)
def test_csv_round_trip_is_lossless(spark, samples):
    rows = [
        (text, number, text)
        for text, number in [
            *samples,
            *((text, 0.1 + 0.2) for text in [None, *EDGE_CASE_STRINGS]),
        ]
    ]
    df = spark.createDataFrame(rows, "first string, number double, last string")
    path = create_scratch_folder(spark)
    write_csv(df, f"{path}/csv")
    assert sorted(
        collect_rows(read_csv(spark, f"{path}/csv", df.schema)), key=repr
    ) == sorted(rows, key=repr)


def test_snapshot_round_trip_is_lossless(spark, output_dir):
    rows = [
        (team, 1500.1, 0.333, None, 1.0, 0.0, 1.0)
        for team in [*EDGE_CASE_STRINGS, "\N{LION FACE}"]
    ]
    write_snapshot(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), output_dir)
    assert sorted(collect_rows(read_snapshot(spark, output_dir))) == sorted(rows)


def test_reads_json_snapshot_keyed_by_team(spark, tmp_path):
    values = (1500.1, 1.0, float("nan"), 2, 0.0, 1.0)
    document = {
        team: dict(zip(SNAPSHOT_SCHEMA.names[1:], values)) for team in ("São Tomé", "B")
    }
    (tmp_path / "teams.json").write_text(
        json.dumps(document, indent=1, ensure_ascii=False), encoding="utf-8"
    )
    expected = [(team, 1500.1, 1.0, None, 2.0, 0.0, 1.0) for team in document]
    assert_same_rows(read_keyed_snapshot(spark, str(tmp_path / "teams.json")), expected)


def test_publish_is_atomic(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_published(spark, output_dir, "a")
    publish(spark, output_dir, {"a": spark.range(1), "b": spark.range(1)})
    with stopping_at_commit(output_dir):
        publish(spark, output_dir, {"a": spark.range(2), "b": spark.range(2)})
    assert [read_published(spark, output_dir, name).count() for name in "ab"] == [1, 1]
    publish(spark, output_dir, {"a": spark.range(3), "b": spark.range(3)})
    assert [read_published(spark, output_dir, name).count() for name in "ab"] == [3, 3]


def test_store_applies_changes_in_order_and_compacts_layers(spark, output_dir):
    table_specs = {
        "keyed": TableSpec("key string, value int", ["key"]),
        "log": TableSpec("value int"),
    }
    store = TableStore(spark, output_dir, table_specs, max_layers=2)
    assert store.read("keyed").isEmpty()
    commits = [
        [("a", 1, False), ("b", 2, False), (None, 3, False), ("never", 4, True)],
        [("a", 5, False), ("b", 6, True)],
        [(None, 7, False), ("c", 8, False)],
        [("b", 9, False), ("c", 10, True)],
    ]
    expected, versions = {}, []
    for index, changes in enumerate(commits):
        changes_df = spark.createDataFrame(
            changes, f"key string, value int, {DELETED} boolean"
        )
        store.commit(f"step-{index}", keyed=changes_df, log=changes_df)
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        versions.append(
            (
                store.read("keyed"),
                [(key, value) for key, value in expected.items() if value],
            )
        )

    for version_df, expected_rows in versions:
        assert_same_rows(version_df, expected_rows)
    assert_same_rows(store.read("log"), [(value,) for value in range(1, 11)])
    assert store.has_commit("step-0") and not store.has_commit("step-4")
    assert (
        len({os.path.dirname(file) for file in store.read("keyed").inputFiles()}) == 2
    )


def test_small_changes_do_not_rewrite_base_files(spark, output_dir):
    store = TableStore(
        spark, output_dir, {"rows": TableSpec("id bigint", ["id"])}, max_layers=2
    )
    store.replace(rows=spark.range(100))
    base_files = set(store.read("rows").inputFiles())
    for deleted_id in range(4):
        store.commit(
            "delete",
            rows=spark.range(deleted_id, deleted_id + 1).withColumn(
                DELETED, F.lit(True)
            ),
        )
    assert_same_rows(store.read("rows"), spark.range(4, 100))
    active_files = set(store.read("rows").inputFiles())
    assert (
        base_files < active_files
        and len({os.path.dirname(file) for file in active_files}) == 2
    )


def test_retention_deletes_only_expired_versions_from_current_process(
    spark, configure, output_dir
):
    configure({RETAINED_VERSIONS.key: 2})
    previous_run_dir = Path(output_dir, "000001-run-0123abcd")
    previous_run_dir.mkdir(parents=True)
    table_specs = {
        "fixed": TableSpec("id bigint"),
        "rows": TableSpec("id bigint", ["id"]),
    }
    store = TableStore(spark, output_dir, table_specs, max_layers=2)
    store.commit("first", fixed=spark.range(3), rows=spark.range(1))
    for size in range(1, 8):
        store.commit("more", rows=spark.range(size, size + 1))
        assert_same_rows(store.read("rows"), spark.range(size + 1))
    assert (
        store.read("fixed").count() == 3
        and previous_run_dir.exists()
        and len(os.listdir(output_dir)) <= 7
    )


def test_only_materialized_tables_can_be_released(spark, output_dir):
    materialized_df = materialize(spark.range(3))
    files = [urlparse(file).path for file in materialized_df.inputFiles()]
    release_materialized(materialized_df)
    assert files and not any(map(os.path.exists, files))
    with pytest.raises(KeyError):
        release_materialized(
            publish(spark, output_dir, {"rows": spark.range(3)})["rows"]
        )


def test_version_tag_rejects_path_traversal(spark, output_dir):
    with pytest.raises(ValueError, match="version tag"), VersionedFolder(
        spark, output_dir
    ).new_version("../up"):
        pass


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    assert unscoped_folder.startswith(get_checkpoint_dir(spark))
    assert [
        os.path.exists(urlparse(folder).path)
        for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_read_merges_change_layers_with_single_window(spark, output_dir):
    store = TableStore(
        spark, output_dir, {"values": TableSpec("key int, value int", ["key"])}
    )
    for layer, keys in enumerate(([1, 2, 3, 4, None], [2, 3, 4, None], [3, 4])):
        rows = [(key, layer, (key, layer) == (4, 2)) for key in keys]
        store.commit(
            f"layer-{layer}",
            values=spark.createDataFrame(
                rows, f"key int, value int, {DELETED} boolean"
            ),
        )
    assert_same_rows(store.read("values"), [(1, 0), (2, 1), (3, 2), (None, 1)])
    assert get_executed_plan(store.read("values")).count("Window [") == 1
