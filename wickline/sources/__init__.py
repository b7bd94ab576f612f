"""Readers and parsers for typed tables, raw CSV files, Kafka messages and landed tick files."""
