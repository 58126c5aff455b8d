"""Jobs: operators wired to tables.  Each job takes (spark, data_dir)."""
