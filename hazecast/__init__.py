"""Weather and air-quality forecasting on Apache Spark, from daily monitor files to a monthly index."""

__version__ = "0.1.0"
