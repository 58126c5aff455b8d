"""Table readers and writers: raw tables, compacted rosters, JSON, run records."""
