"""Card-statement analytics on Spark: clean, load into a star schema, report."""
