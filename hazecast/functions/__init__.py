"""Column expression helpers. Each takes column names and uses only built-in Spark SQL, with no Python UDFs."""
