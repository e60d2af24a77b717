"""Readers and writers for CSV files, the warehouse folder, the catalog and relational databases."""
