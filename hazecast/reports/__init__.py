"""Read-only reports. Each takes a SparkSession and the input folder, and returns a DataFrame."""
