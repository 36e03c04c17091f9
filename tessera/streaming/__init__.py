"""Incremental ingest jobs on Structured Streaming.

Every job reads its feed as a file stream, keeps its progress in a
checkpoint under the shared work folder, and can be stopped and restarted at
any point: a restarted query resumes after the last committed batch and
rewrites nothing twice.
"""
