"""Reports on listening, listeners and sessions, from the fact table and the staged events."""
