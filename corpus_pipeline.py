"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the output of the previous stage. Run it as `python corpus_pipeline.py DATA OUTPUT`, or with
`spark-submit`, where the data directory contains the `documents`, `labels` and `benchmark` tables.

No stage redacts secrets or PII: the full content of every retained document is written to the token files.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.corpus import WIDE_ROW_PARQUET_OPTIONS, read_corpus_table, store
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.mixing import mix_documents
from touchline.llm.quality import filter_by_quality
from touchline.llm.queries import is_held_out, publish_tokens
from touchline.session import build_session
from touchline.sources.filesystem import delete_owned_folder
from touchline.sources.scratch import create_scratch_folder, scratch_scope

# Spark config key for the token output directory. If unset, the files only last for the lifetime of the application.
TOKEN_DIR_CONF = "spark.touchline.tokenFolder"


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null texts are scored as empty strings, long texts are not truncated, and duplicate rows are scored individually.
    Documents scoring exactly 0.5 are kept, and all documents are kept if none has a label. Empty input produces empty
    output, and other columns pass through.
    """
    return filter_by_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates.

    Null and empty texts are never grouped and are always kept. Long texts are not truncated. The Jaccard similarity
    threshold of 0.75 is inclusive. Null IDs sort last, and rows with the same ID and text are reduced to one. Empty
    input produces empty output, and other columns pass through.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item, along with any rows that share their ID.

    Null IDs are treated as a single ID. Null and empty texts never match, long texts are searched in full, and matches
    indistinguishable from chance are ignored. Empty input produces empty output, and other columns pass through.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    Token counts cover the full text and match what `encode` writes. Null is treated as a separate category, null and
    empty texts are sampled like the rest of their stratum, and duplicate rows are kept or dropped together. Empty input
    produces empty output. Other columns pass through, and an existing `topic` column is used instead of a topic model.
    """
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return an index of each row's position, read back from the output.

    A null or empty text is encoded as just the EOS token, long texts are not truncated, and every row is written
    regardless of its ID. Empty input produces an empty index. Other columns are ignored.
    """
    return publish_tokens(
        docs,
        spark.conf.get(TOKEN_DIR_CONF, None) or create_scratch_folder(spark, "tokens"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing to Parquet between stages, and return the final stage's output.

    Each filter stage's intermediate input and scratch tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, data_dir)
    previous_dir = None
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            filtered_df = stage(spark, docs, data_dir)
            filtered_df.write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(
                f"{stage_dir}/kept", compression="zstd"
            )
        if previous_dir:
            delete_owned_folder(spark, previous_dir)
        docs = spark.read.schema(filtered_df.schema).parquet(f"{stage_dir}/kept")
        previous_dir = stage_dir
    return store(last_stage(spark, docs, data_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="the folder for the token files")
    args = parser.parse_args()
    index_df = run(build_session({TOKEN_DIR_CONF: args.output}), args.data)
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
