"""Test the corpus jobs under repeated loss of shuffle output, simulating executor failures."""

import pytest

from tests.support import losing_shuffle_output, collect_rows, sample_data_path
from tillhouse.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.token_id_files,
        jobs.toxicity_scores,
        jobs.secret_findings,
        jobs.personal_data_findings,
        jobs.near_duplicate_documents,
        jobs.quality_scores,
        jobs.source_mix,
        jobs.near_duplicate_embeddings,
        jobs.repeated_passage_removal,
    ],
)
def test_results_are_unchanged_after_stage_recomputation(spark, job):
    data_dir = sample_data_path("sf0.001")
    baseline = collect_rows(job(spark, data_dir))
    with losing_shuffle_output(spark):
        assert collect_rows(job(spark, data_dir)) == baseline != []
