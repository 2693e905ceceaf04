"""Readers for the landed tables, change logs and topics."""
