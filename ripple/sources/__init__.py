"""Readers: declared tables, text, CSV, JDBC, message topics, a custom parallel source, literal rows."""
