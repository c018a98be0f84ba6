"""Typed readers and writers: raw input tables, listing CSV files, statement pages, stored tables."""
