"""Independent DuckDB reference SQL for validating the queries that have exact results."""

from importlib import resources

_FILES = resources.files(__package__)

EQUAL_DOCUMENTS_SQL = (_FILES / "equal_documents.sql").read_text(encoding="utf-8")
SIMILAR_DOCUMENTS_SQL = (_FILES / "similar_documents.sql").read_text(encoding="utf-8")
