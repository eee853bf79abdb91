"""Readers and writers.

Readers take a DataFrame of ``file_path`` and ``file_bytes`` and parse it on the executors, so any number
of files with mixed layouts load into one table and a corrupt file is reported as a row instead of failing the job.
"""
