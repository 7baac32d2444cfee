"""Validate the mapping between reference codes, pmids and DOIs, resolve codes and backfill missing identifiers."""
