"""Readers and writers for Parquet tables, raw station CSV files, prepared splits and result files."""
