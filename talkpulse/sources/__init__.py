"""Readers for captured topics, catalog CSV files and host log files."""
