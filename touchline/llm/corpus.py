"""Corpus table schemas and document helpers shared by several operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize
from touchline.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# The tokenizer of the model to be trained, as a file name in `TOKENIZER_DIR`.
TRAINING_TOKENIZER = "word_bpe_49k.json"

ROW_KEY_DDL = "row_key struct<id: long, hash: long>"

# A single row can hold megabytes. By default, Parquet would buffer 100 rows before checking their size.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MERGE_FAN_IN = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a key for joining results back to their text, even if ids are null or duplicated."""
    fields = F.col("doc_id").cast("long").alias("id"), F.xxhash64(
        text_or_empty()
    ).alias("hash")
    return F.struct(*fields).alias("row_key")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose `doc_id` appears in `excluded`, using a null-safe anti join."""
    # Materialize the ids so that Spark knows their size. If they are small enough to broadcast, texts are not shuffled.
    ids = store(excluded.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def tree_reduce(
    summaries: DataFrame, num_partitions: int, merge: Callable[[pa.Table], pa.Table]
) -> pa.Table:
    """Merge at most `num_partitions` single-row partitions, a few at a time, and collect the resulting row."""

    def merge_group(rows: pa.Table) -> pa.Table:
        return merge(rows).append_column("part", rows["part"][:1])

    summaries = summaries.withColumn("part", F.spark_partition_id())
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _MERGE_FAN_IN)
        bucketed = summaries.withColumn("part", F.col("part") % num_partitions)
        summaries = bucketed.groupBy("part").applyInArrow(merge_group, bucketed.schema)
    return summaries.drop("part").toArrow()


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result that is about as large as the corpus.

    The table is zstd-compressed, and its shuffle files are removed immediately rather than at a later garbage
    collection, so that a job's peak disk usage is that of its largest step rather than the sum of all steps.
    """
    with _temporarily_enable(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(
            rows,
            {
                **WIDE_ROW_PARQUET_OPTIONS,
                "compression": "zstd",
                "parquet.compression.codec.zstd.level": "1",
            },
        )


@contextmanager
def _temporarily_enable(spark: SparkSession, conf_key: str) -> Iterator[None]:
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
