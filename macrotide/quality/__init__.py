"""Data quality checks for ingested batches, configuration, series and marts."""
