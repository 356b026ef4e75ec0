"""Curation, pseudonymisation and right-to-erasure jobs for vital-sign data on Apache Spark."""

from wardlake.session import build_session
from wardlake.sources.layout import Stores
from wardlake.sources.store import Store

__all__ = ["Store", "Stores", "build_session"]
