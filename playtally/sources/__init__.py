"""Readers and writers for Parquet tables, JSON landing directories, databases and external services."""
