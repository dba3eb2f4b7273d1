"""End-to-end batch jobs that read a source, apply operators and commit to a store."""
