"""Readers, JSON line ingest, checksum verification and sinks."""
