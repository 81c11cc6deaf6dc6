"""Data sources: stored tables, edge databases, message buses and replays."""
