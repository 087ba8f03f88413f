"""Fetch, mask, load, model, test and report on person records with PySpark."""

from veilmart.session import build_session
from veilmart.settings import Settings

__all__ = ["Settings", "build_session"]
