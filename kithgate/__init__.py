"""Relationship-based access control and contact data maintenance on Apache Spark."""

from kithgate.operators.policy import AccessPolicy
from kithgate.session import build_session
from kithgate.sources.store import Store
from kithgate.sources.tables import Tables

__all__ = ["AccessPolicy", "Store", "Tables", "build_session"]
