"""Structured Streaming jobs for loading and monitoring.

Records can arrive days late and duplicates can arrive arbitrarily far apart, so no stream uses a
watermark. Each job's result is independent of input order and micro-batch boundaries. A job
restarted on the same workspace resumes where it stopped.
"""
