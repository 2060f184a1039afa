"""Jobs, one function of ``(spark, data_dir)`` each, grouped by input domain."""
