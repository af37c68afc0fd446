"""Sources and sinks: Parquet tables, landed API payloads, CSV folder trees, REST fetches."""
