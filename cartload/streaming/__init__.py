"""Structured Streaming jobs that ingest files from a landing directory.

Each run processes all available files and then returns the persisted result. The next run with the same
`output_dir` resumes from the checkpoint, even after a crash, without data loss or duplicates.

None of the jobs sets a watermark: rows can be weeks late and must still be processed, so results are independent of
arrival order and batch size.
"""
