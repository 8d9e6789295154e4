"""Document output: NDJSON files or a caller-supplied bulk sender."""

from cablescope.sinks.documents import document_id, to_documents, write_documents

__all__ = ["document_id", "to_documents", "write_documents"]
