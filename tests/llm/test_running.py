"""Test that text jobs return consistent results from the CLI and after stage retries."""

from cartload.cli import main
from cartload.llm import queries
from cartload.llm.__main__ import JOB_GROUPS
from cartload.session import run_concurrently
from tests.support import losing_shuffle_output, to_sorted_rows

# Sensitive to retries: these sample range bounds, assign row numbers, write their own files or append to a store.
AT_RISK_QUERIES = [
    queries.exact_copies,
    queries.token_files,
    queries.packed_sequences,
    queries.token_counts,
]


def test_results_are_unchanged_after_shuffle_output_loss(spark, small_corpus):
    def run_queries():
        return run_concurrently(
            spark,
            lambda query: to_sorted_rows(query(spark, small_corpus)),
            AT_RISK_QUERIES,
        )

    baseline = run_queries()
    with losing_shuffle_output(spark):
        assert run_queries() == baseline


def test_cli_passes_options_to_job(spark, small_corpus, tmp_path):
    options = [
        "--limit",
        "0",
        "--cache-dir",
        str(tmp_path / "cache"),
        "--save",
        str(tmp_path / "counts"),
    ]
    assert main(["token_counts", small_corpus, *options], spark, JOB_GROUPS) == 0
    assert (
        spark.read.parquet(str(tmp_path / "counts"))
        .filter("over_limit != (n_tokens > 0)")
        .isEmpty()
    )
    assert (tmp_path / "cache").is_dir()
