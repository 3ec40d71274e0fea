import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.documents import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)
from tests.support import assert_same_rows
from touchline.llm.corpus import TRAINING_TOKENIZER
from touchline.llm.mixing import (
    MAX_LOCAL_CELLS,
    MixtureConfig,
    UnmetTargetsWarning,
    mix_documents,
    fit_sampling_probabilities,
    sample_mixture,
)
from touchline.llm.pretokens import read_tokenizer
from touchline.llm.queries import mixture_sample


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (
            n,
            random_prose(n, rng.randint(5, 40)),
            rng.choice(["en", "en", "en", "de", None]),
            rng.choice("aaabbc"),
        )
        for n in range(6000)
    ]


def token_totals_by(sample, margin, weight_fn):
    totals = Counter()
    for row in sample:
        totals[row[margin]] += row.tokens * weight_fn(row)
    return totals


def reference_probabilities(sample, targets, budget):
    """Compute the expected sampling probabilities.

    Raking converges to one factor per level. This reference solves for all factors jointly with Newton's method.
    """
    levels = [
        (margin, level) for margin, weights in targets.items() for level in weights
    ]
    indicators = np.array(
        [[row[margin] == level for margin, level in levels] for row in sample], float
    )
    target_tokens = [
        budget * targets[margin][level] / sum(targets[margin].values())
        for margin, level in levels
    ]
    log_factors = np.zeros(len(levels))
    for _ in range(100):
        expected_tokens = np.array([row.tokens for row in sample]) * np.minimum(
            np.exp(indicators @ log_factors), 1
        )
        log_factors += np.linalg.lstsq(
            indicators.T * expected_tokens @ indicators,
            target_tokens - expected_tokens @ indicators,
            rcond=1e-10,
        )[0]
    return np.minimum(np.exp(indicators @ log_factors), 1)


def test_expected_and_sampled_tokens_meet_all_marginal_targets(spark, rows):
    targets = {"source": {"a": 1, "b": 1, "c": 1}, "lang": {"en": 2, "de": 1, None: 1}}
    targets["topic"] = dict.fromkeys(range(8), 1)
    docs = make_documents_df(spark, rows).withColumn("topic", F.col("doc_id") % 8)
    sample = sample_mixture(
        docs, MixtureConfig(targets=targets, token_share=0.4)
    ).collect()
    budget = 0.4 * sum(row.tokens for row in sample)
    tokenizer = Tokenizer.from_str(read_tokenizer(TRAINING_TOKENIZER))
    assert all(
        row.tokens
        == len(tokenizer.encode(rows[row.doc_id][1], add_special_tokens=False))
        for row in sample
    )
    assert all(row.targets_met and row.topic == row.doc_id % 8 for row in sample)
    assert [row.probability for row in sample] == pytest.approx(
        reference_probabilities(sample, targets, budget), abs=1e-5
    )
    for margin, weights in targets.items():
        target_tokens = {
            level: budget * weight / sum(weights.values())
            for level, weight in weights.items()
        }
        assert token_totals_by(
            sample, margin, lambda row: row.probability
        ) == pytest.approx(target_tokens, rel=1e-4)
        assert token_totals_by(
            sample, margin, lambda row: row.sampled
        ) == pytest.approx(target_tokens, rel=0.15)


def test_scarce_level_is_fully_sampled_and_unlisted_level_is_excluded(spark):
    rows = [
        (n, "w " * size, "en", source)
        for n, (source, size) in enumerate(zip("abcd", (10, 200, 400, 390)))
    ]
    config = MixtureConfig(
        ["source"], {"source": {"a": 5, "b": 1, "c": 2, "absent": 9}}, token_share=0.31
    )
    with pytest.warns(UnmetTargetsWarning):
        result_df = sample_mixture(make_documents_df(spark, rows), config).select(
            "source", "probability"
        )
    assert_same_rows(result_df, [("a", 1.0), ("b", 0.5), ("c", 0.5), ("d", 0.0)])


def test_reports_conflicting_marginal_targets(spark):
    cells_df = spark.createDataFrame(
        [("a", "en", 1000), ("b", "de", 1000)],
        "source string, lang string, tokens long",
    )
    config = MixtureConfig(
        ["source", "lang"], {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}}
    )
    with pytest.warns(
        UnmetTargetsWarning, match="source '.' gets .00 tokens instead of .00"
    ):
        result = fit_sampling_probabilities(cells_df, config)
    expected = [
        ("a", 900.0, 100.0, False),
        ("b", 100.0, 900.0, False),
        ("en", 100.0, 100.0, True),
    ]
    assert_same_rows(
        result.report.drop("margin", "supply"), [*expected, ("de", 900.0, 900.0, True)]
    )
    assert not result.met


def test_recovers_true_topics_across_languages_and_partition_counts(spark):
    rng, true_topics, rows = random.Random(1), [], []
    vocabulary = {
        name: random_words(name, 400 if name in ("en", "de") else 100)
        for name in ("en", "de", *range(8))
    }
    for doc_id in range(3000):
        true_topics += rng.choices(range(8), [8, 4, 2, 2, 2, 1, 1, 1])
        lang = rng.choice(["en", "de"])
        length = rng.randint(30, 90)
        text = " ".join(
            rng.choices(vocabulary[lang], k=length)
            + rng.choices(vocabulary[true_topics[-1]], k=length)
        )
        rows.append((doc_id, text, lang, "web"))
    sample, repartitioned_sample = (
        sample_mixture(
            make_documents_df(spark, rows, partitions).drop("topic")
        ).collect()
        for partitions in (1, 5)
    )
    top_pairs = Counter(
        (true_topics[row.doc_id], row.topic) for row in sample
    ).most_common(8)
    assert all(len(set(topics)) == 8 for topics in zip(*dict(top_pairs))) and sum(
        dict(top_pairs).values()
    ) > 0.98 * len(rows)
    assert_same_rows(sample, repartitioned_sample)


def test_distributed_raking_matches_in_memory_across_partition_counts(
    spark, rows, configure
):
    config = MixtureConfig(["source", "lang"], max_sweeps=2)
    in_memory_sample = sample_mixture(
        make_documents_df(spark, rows, 1), config
    ).collect()
    configure({MAX_LOCAL_CELLS.key: "1"})
    assert_same_rows(
        sample_mixture(make_documents_df(spark, rows, 5), config), in_memory_sample
    )


@pytest.mark.filterwarnings("ignore:the targets cannot all be met")
def test_samples_edge_case_rows_and_preserves_columns(spark, rows):
    docs = make_documents_df(spark, [*rows[:50], *edge_case_rows()]).withColumnRenamed(
        "topic", "_sketch"
    )
    sample = sample_mixture(docs).collect()
    mixed_df = mix_documents(docs)
    assert len(sample) == 50 + len(edge_case_rows()) and all(
        0 <= row.probability <= 1 for row in sample
    )
    assert len({row for row in sample if row.doc_id == -6}) == 1
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.select("doc_id", "tokens"),
        [(row.doc_id, "junk") for row in sample if row.sampled],
    )


def test_handles_input_without_tokens(spark):
    assert mix_documents(make_documents_df(spark, []).drop("topic")).collect() == []
    result_df = sample_mixture(
        make_documents_df(spark, [(1, None), (2, "")]).drop("topic")
    )
    assert [(row.topic, row.probability) for row in result_df.collect()] == [
        (0, 0.5),
        (0, 0.5),
    ]


def test_query_flattens_every_marginal_distribution(spark, medium_data):
    sample = mixture_sample(spark, medium_data).collect()
    for margin in ("source", "lang", "topic"):
        available_tokens = token_totals_by(sample, margin, lambda row: 1)
        scale = 1.0
        for _ in range(50):
            target_tokens = {
                level: min(scale * tokens**0.5, tokens)
                for level, tokens in available_tokens.items()
            }
            scale *= 0.5 * available_tokens.total() / sum(target_tokens.values())
        assert token_totals_by(
            sample, margin, lambda row: row.probability
        ) == pytest.approx(target_tokens, rel=1e-3)
    assert all(row.targets_met for row in sample)
