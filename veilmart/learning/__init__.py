"""Lightweight models for imputing missing values and detecting anomalies.

For model evaluation, every fifth row by sequence number is held out as the ``test`` split.
"""
