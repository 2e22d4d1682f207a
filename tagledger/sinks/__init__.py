"""Sinks: a Parquet catalog of load folders, and relational databases over JDBC."""
