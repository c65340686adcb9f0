"""Readers for stored tables, audit files and message streams."""
