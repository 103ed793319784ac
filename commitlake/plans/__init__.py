"""Jobs: one function per query, each taking (spark, data_dir)."""
