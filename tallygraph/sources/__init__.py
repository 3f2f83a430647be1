"""Sources and sinks: text files, message topics, reports and directories of Parquet tables."""
