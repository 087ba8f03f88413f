"""Operators that turn a raw text corpus into training data for language models.

Each operator selects only the columns it needs, so extra columns cannot cause name collisions. Null
text is treated as empty, long texts are never truncated, and empty input produces empty output.
Each operator's docstring describes how it handles null ids and duplicate rows.
"""
