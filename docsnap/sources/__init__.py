"""Readers, response triage, payload extraction and sinks."""
