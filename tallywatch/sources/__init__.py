"""Read raw tables, and persist or publish results."""
