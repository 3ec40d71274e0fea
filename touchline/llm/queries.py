"""Queries that apply the corpus operators, with production settings, to the `documents` table of a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import TRAINING_TOKENIZER, read_corpus_table
from touchline.llm.decontamination import flag_contaminated
from touchline.llm.exact_dedup import find_exact_duplicates
from touchline.llm.filter_audit import (
    audit_filters,
    uppercase_above,
    distinct_words_below,
    word_count_below,
    matches_pattern,
)
from touchline.llm.jaccard_join import find_near_duplicate_groups
from touchline.llm.mixing import sample_mixture
from touchline.llm.personal_data import CORE_KINDS, scan_personal_data
from touchline.llm.quality import score_quality
from touchline.llm.repeats import remove_repeats
from touchline.llm.secret_scan import RULE_KINDS, scan_secrets
from touchline.llm.spans import format_spans, filter_spans_by_kind
from touchline.llm.token_counts import count_tokens
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its duplicate group's retained id and size, and the SHA-256 of its case-folded text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1024-token context window."""
    return count_tokens(
        read_corpus_table(spark, data_dir), COUNTING_TOKENIZER, limit=1024
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of those matches, and a list of all detected spans."""
    return _summarise_findings(
        scan_secrets(read_corpus_table(spark, data_dir)), RULE_KINDS
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span count per core kind, a digest of those spans, and a list of all detected spans."""
    return _summarise_findings(
        scan_personal_data(read_corpus_table(spark, data_dir)), CORE_KINDS
    )


def _summarise_findings(findings_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    count_columns = (
        F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in kinds
    )
    digest = F.sha2(format_spans(filter_spans_by_kind(spans, kinds)), 256)
    return findings_df.select(
        "doc_id",
        *count_columns,
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, and best-covered item with its coverage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of the documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the held-out labels."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out()
    )
    scores_df = score_quality(read_corpus_table(spark, data_dir), train_labels_df)
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's location, length and checksum, as decoded from those files."""
    return publish_tokens(
        read_corpus_table(spark, data_dir), create_scratch_folder(spark, "tokens")
    )


def publish_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write token files for training and return their index."""
    write_token_files(docs, path, TRAINING_TOKENIZER, END_OF_DOCUMENT_ID)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and draw for a 50% token sample rebalanced by source, language and topic."""
    return sample_mixture(read_corpus_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), width=5, threshold=0.75
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and the SHA-256 of what remains."""
    return remove_repeats(read_corpus_table(spark, data_dir), window=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-language removal counts for every ordering of five filters.

    The filters remove documents that are short (A), repetitive (B), uppercase-heavy (C), contain symbols (D) or are
    exact duplicates (E).
    """
    filters = {
        "A": word_count_below(100),
        "B": distinct_words_below(80),
        "C": uppercase_above(10),
        "D": matches_pattern("[#$%&*|]"),
    }
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels, filters, copy_filter="E", part="lang")


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
cells AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad
    FROM judged LEFT JOIN labels USING (doc_id)
    GROUP BY part, failed),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step
          FROM (SELECT *, unnest((SELECT list(filter_order) FROM orders WHERE len(filter_order) = 5)) AS filter_order
                FROM cells))),
counted AS (
    SELECT part, filter_order, step, letter,
           sum(if(fails OR gone, 0, n))::BIGINT AS kept, sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant, sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone, bad, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step, letter)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counted
"""
