"""Sources and sinks: API responses, bronze snapshot files, lake tables,
the run ledger and a REST data source."""
