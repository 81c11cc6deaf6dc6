"""Batch jobs: each reads a source, writes to its destinations, and is safe to rerun."""
