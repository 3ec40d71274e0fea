"""Exact deduplication by three-stage salted aggregation, so that no task receives all copies of a frequent text.

1. Each task merges the equal texts within a slice of its input.
2. Those local groups are shuffled by digest and salt, and each salt picks one winner per text.
3. Only the per-salt winners, at most `salts` per text, are merged across salts.

The digest is only used to partition rows. Every stage compares the full content, so a hash collision cannot merge
different texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    slice_batches,
)
from touchline.llm.corpus import select_id_and_text, store
from touchline.settings import SHUFFLE_PARTITIONS

_LOCAL_DEDUP_BYTES = 16 * 2**20
_MIN_SALTS = 64
_SALT_GROUP_KEYS = ["digest", "salt", "variant"]


def sha256_hex(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Group the texts that are equal after ASCII lowercasing, and mark the row with the largest id in each as kept.

    Returns one row per input row: `doc_id`, `keep_id` (the id of the retained row), `group_size`, `kept` and the
    `digest` of the normalized text in UTF-8. By default there is one salt for every three shuffle partitions, so that a
    text making up a third of the corpus yields about one average task's worth of rows per salt.

    A null text equals the empty string, and texts of any length are compared in full. A null id ranks below all others.
    Duplicate rows each count towards the group size, and exactly one row per group is kept even if ids tie. An empty
    table gives an empty result. Other columns are ignored.
    """
    if salts is None:
        salts = max(SHUFFLE_PARTITIONS.get(docs.sparkSession) // 3, _MIN_SALTS)
    if salts < 1:
        raise ValueError(f"salts must be at least 1, not {salts}")
    local_groups = select_id_and_text(docs).mapInArrow(
        _deduplicate_locally, "content binary, members array<long>"
    )
    # Derive the salt from the input partition, so that a retried task sends each document to the same shuffle partition.
    keyed_groups = local_groups.withColumns(
        {"digest": digest(F.col("content")), "salt": F.spark_partition_id() % salts}
    )
    salted_groups = store(_deduplicate_within_salts(keyed_groups))
    global_stats = _merge_across_salts(salted_groups.filter("wins_salt"))
    groups = salted_groups.select(*_SALT_GROUP_KEYS, "members", "wins_salt").join(
        global_stats, _SALT_GROUP_KEYS
    )
    members = groups.select("*", F.posexplode("members").alias("place", "doc_id"))
    is_kept = F.col("wins_all") & F.col("wins_salt") & (F.col("place") == 0)
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct normalized text in each slice, with its document ids in descending order."""
    for batch in slice_batches(batches, "text", _LOCAL_DEDUP_BYTES):
        raw, offsets = flatten_bytes(batch["text"])
        encoded = to_binary_array(raw.lower(), offsets).dictionary_encode()
        rows = pa.table({"group": encoded.indices, "doc_id": batch["doc_id"]})
        sorted_ids = batch["doc_id"].take(
            pc.sort_indices(rows, [("group", "ascending"), ("doc_id", "descending")])
        )
        members = to_list_array(
            sorted_ids, sizes_to_offsets(np.bincount(encoded.indices.to_numpy()))
        )
        yield pa.record_batch({"content": encoded.dictionary, "members": members})


def _deduplicate_within_salts(local_groups: DataFrame) -> DataFrame:
    """Number the distinct texts of each digest and salt as `variant`. Only each variant's winner keeps its content."""
    content_window = Window.partitionBy("digest", "salt", "content")
    ranked = local_groups.repartition("digest", "salt").select(
        "*",
        F.dense_rank()
        .over(Window.partitionBy("digest", "salt").orderBy("content"))
        .alias("variant"),
        (
            F.row_number().over(content_window.orderBy(F.desc(F.col("members")[0])))
            == 1
        ).alias("wins_salt"),
        F.sum(F.size("members")).over(content_window).alias("salt_size"),
    )
    return ranked.withColumn("content", F.when(F.col("wins_salt"), F.col("content")))


def _merge_across_salts(salt_winners: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("digest", "content").orderBy(
        F.desc("best_id"), "salt"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = salt_winners.select(
        *_SALT_GROUP_KEYS, "content", "salt_size", F.col("members")[0].alias("best_id")
    )
    return candidates.select(
        *_SALT_GROUP_KEYS,
        F.max("best_id").over(group_window).alias("keep_id"),
        F.sum("salt_size").over(group_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("wins_all"),
    )
