"""Readers and writers: statement folders, Parquet tables, the warehouse and relational databases."""
