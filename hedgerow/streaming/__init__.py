"""Structured Streaming jobs that incrementally maintain lookups, counts and crosswalks.

Rows may be late, duplicated or out of order with no bound on the delay, so state is kept without a
watermark. Writes are idempotent: each micro-batch writes under its batch ID, and a retry overwrites
that output. A job restarted on the same folder therefore neither loses nor duplicates data.
"""
