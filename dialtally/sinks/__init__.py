"""Sinks for committed tables and the published CSV and JSON documents."""
