"""Tests that shuffle volume stays proportional to job input size. All test data is synthetic."""
