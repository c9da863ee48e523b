"""Sources and sinks: Parquet tables, landed JSON Lines, CSV sheets and vector indexes."""
