"""Structured Streaming jobs that update tables as transaction lines arrive.

Lines can arrive or be resent years late, so there is no watermark and state is kept on disk
indefinitely. Each job resumes from its checkpoint and writes to an idempotent sink, so restarts
produce no duplicates.
"""
