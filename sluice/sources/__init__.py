"""Sources and sinks: Parquet tables, text lines, typed TSV, word lists and text outputs."""
