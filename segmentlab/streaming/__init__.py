"""Structured Streaming jobs.

Each job processes all available files and returns its output table. Rerunning with the same
``out_dir``, after new files arrive or after a failure, resumes from the checkpoint.
"""
