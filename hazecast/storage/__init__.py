"""State persisted across Spark jobs: scratch tables, keyed tables and stage outputs for resumable runs."""
