"""Structured Streaming services. Each resumes from its checkpoint without loss or duplicates."""
