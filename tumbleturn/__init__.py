"""Clean, validate and analyse swimming league results with Apache Spark."""

from tumbleturn.session import build_session
from tumbleturn.sources.tables import Season

__all__ = ["Season", "build_session"]
