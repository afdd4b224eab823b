"""Named jobs composed from the operators, each a function of (spark, data_dir)."""
