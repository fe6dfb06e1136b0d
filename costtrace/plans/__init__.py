"""Jobs of (spark, tables folder) -> DataFrame, and the multi-stage runs."""
