"""Command-line interface for the text processing jobs: `python -m cartload.llm <job> <data_dir> [options]`."""

import sys

from cartload.cli import main
from cartload.llm import queries

JOB_GROUPS = {
    "Extracting and filtering": [
        queries.main_text,
        queries.language_id,
        queries.personal_data,
        queries.benchmark_contamination,
        queries.lm_scores,
    ],
    "Copies": [queries.exact_copies, queries.near_copies],
    "Tokens": [queries.token_counts, queries.token_files, queries.packed_sequences],
}

if __name__ == "__main__":
    sys.exit(main(groups=JOB_GROUPS))
