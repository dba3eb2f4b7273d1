"""Call and billing analytics for multi-tenant dialling services, on Apache Spark."""

from dialtally.session import build_session
from dialtally.sinks.store import Store
from dialtally.sources.tables import Tables
from dialtally.vocabulary import Vocabulary

__all__ = ["Store", "Tables", "Vocabulary", "build_session"]
