"""Turn repeated full snapshots of a paginated source into an audited current-state table, on Apache Spark."""

from snaplake.schema import BREWERIES, RecordSchema
from snaplake.session import build_session
from snaplake.settings import Settings
from snaplake.sources.lake import Lake

__all__ = ["BREWERIES", "Lake", "RecordSchema", "Settings", "build_session"]
