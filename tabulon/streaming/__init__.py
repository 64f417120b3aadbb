"""Structured Streaming versions of the profiles and scorers.

Each job reads arriving Parquet files with a declared schema, keeps its progress
in a checkpoint under the shared checkpoint folder, and runs until the files
present have been processed (``availableNow``). Started again, it resumes from
the checkpoint: files already processed are neither lost nor counted twice.
"""
