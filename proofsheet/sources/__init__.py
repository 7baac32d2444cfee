"""Readers for stored tables, downloaded spreadsheets and bibliographic exports."""
