"""Readers for landed payloads and stored tables, and the JDBC connector."""
