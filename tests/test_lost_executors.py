"""Test that jobs using row numbering, range sampling or iteration return the same results after stage retries."""

from cartload.jobs import JOBS
from cartload.session import run_concurrently
from tests.support import assert_matches_sql, losing_shuffle_output

AT_RISK_JOBS = [
    "payment_allocation",
    "products_bought_together",
    "customer_identity_clusters",
    "dump_export",
]


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir):
    with losing_shuffle_output(spark):
        run_concurrently(
            spark,
            lambda name: assert_matches_sql(
                JOBS[name](spark, sample_dir), name, sample_dir
            ),
            AT_RISK_JOBS,
        )
