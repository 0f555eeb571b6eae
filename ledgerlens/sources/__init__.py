"""Readers and writers: Parquet tables, ledger CSV file sets and exports."""
