"""Readers for the stored tables and for delivered text and JSON."""
