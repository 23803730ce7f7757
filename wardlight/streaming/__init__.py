"""Structured Streaming jobs that incrementally process directories of incoming Parquet files.

Each call processes all available files and returns the stored result. Calling again with the same
``output`` folder resumes from its checkpoint with exactly-once semantics.
"""
