"""Jobs: one function per query, taking a SparkSession and the folder of input tables."""
