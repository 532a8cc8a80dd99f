"""Batch jobs that read and write stored tables: loading, building, publishing, merging and exporting."""
