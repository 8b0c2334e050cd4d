"""Sources and sinks: bronze readers and Parquet warehouse tables."""
