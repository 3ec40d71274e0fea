import pytest

import corpus_pipeline
from tests.llm.documents import make_documents_df, edge_case_rows, random_prose
from tests.support import assert_same_rows
from touchline.llm.corpus import read_corpus_table
from touchline.llm.mixing import sample_mixture
from touchline.llm.token_files import read_token_files


def run_stages(spark, docs, data_dir, work_dir):
    """Run the stages with a Parquet round trip after each, and return the input rows and every stage's output rows."""
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work_dir}/{name}")
        output_df = spark.read.parquet(f"{work_dir}/{name}")
        assert output_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode
        results.append((docs := output_df).collect())
    return results


def test_each_filter_drops_rows_and_token_files_contain_the_rest(
    spark, medium_data, tmp_path, configure, output_dir
):
    results = run_stages(
        spark, read_corpus_table(spark, medium_data), medium_data, tmp_path
    )
    raw, filtered, deduped, decontaminated, mixed, encoded = (
        {row.doc_id: row for row in rows} for rows in results
    )
    assert (
        raw.keys()
        > filtered.keys()
        > deduped.keys()
        > decontaminated.keys()
        > mixed.keys()
        == encoded.keys()
    )
    assert all(row == raw[doc_id] for doc_id, row in mixed.items())
    assert len({row.text for row in deduped.values()}) == len(deduped)
    benchmark = read_corpus_table(spark, medium_data, "benchmark").collect()
    contaminated_ids = {
        doc_id
        for doc_id, row in deduped.items()
        if any(item.text in row.text for item in benchmark)
    }
    assert decontaminated.keys() == deduped.keys() - contaminated_ids

    configure({corpus_pipeline.TOKEN_DIR_CONF: output_dir})
    assert_same_rows(corpus_pipeline.run(spark, medium_data), results[-1])
    assert_same_rows(read_token_files(spark, output_dir, with_ids=False), results[-1])


def test_empty_input_passes_through_all_stages(spark, small_data, tmp_path):
    assert not any(
        run_stages(
            spark, make_documents_df(spark, []).drop("topic"), small_data, tmp_path
        )
    )


@pytest.mark.filterwarnings("ignore:the targets cannot all be met")
def test_each_stage_drops_only_expected_edge_case_rows(spark, small_data, tmp_path):
    benchmark_text = read_corpus_table(spark, small_data, "benchmark").first().text
    rows = [*edge_case_rows(), (-8, benchmark_text), (-9, random_prose("no id", 60))]
    _, filtered, deduped, decontaminated, mixed, encoded = run_stages(
        spark, make_documents_df(spark, rows).drop("topic"), small_data, tmp_path
    )

    def assert_ids(actual_rows, expected_ids):
        assert_same_rows(
            [row[:1] for row in actual_rows], [(doc_id,) for doc_id in expected_ids]
        )

    # No row has a label, so all score 0.5 and are kept. The second -6 row and the null-ID copy of -9 are duplicates.
    assert_ids(filtered, [doc_id for doc_id, _ in rows])
    retained_ids = [-1, -2, -3, -4, -5, -6, -7, -7, None, 2**62, -9]
    assert_ids(deduped, [*retained_ids, -8])
    assert_ids(decontaminated, retained_ids)
    sampled_rows = (
        sample_mixture(spark.read.parquet(f"{tmp_path}/decontamination"))
        .filter("sampled")
        .collect()
    )
    for stage_rows in (mixed, encoded):
        assert_ids(stage_rows, [row.doc_id for row in sampled_rows])
    assert sampled_rows
