"""Structured Streaming: continuous ingest of log lines and live reports."""
