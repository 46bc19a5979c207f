"""Readers for the catalogue tables and the raw CSV exports."""
