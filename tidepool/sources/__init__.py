"""Readers: the warehouse's Parquet tables and its stage of raw files."""
