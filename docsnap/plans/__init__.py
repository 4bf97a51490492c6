"""Named jobs.  Each takes ``(spark, data_dir)``, reads the stored tables
under ``data_dir`` and returns a DataFrame; none collects its result."""
