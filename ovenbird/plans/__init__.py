"""Jobs of ``(spark, data_dir)``: read the raw tables whole and run one question."""
