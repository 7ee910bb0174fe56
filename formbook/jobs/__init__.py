"""Batch jobs that write outputs or update stored tables. All are safe to rerun."""
