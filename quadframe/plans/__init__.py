"""Ready-made jobs over a folder of input tables, one function of (spark, data_dir) each."""
