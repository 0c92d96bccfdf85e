"""Read-only analytics over plays, fetches and stored reports."""
