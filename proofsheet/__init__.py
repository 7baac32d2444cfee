"""Audit, reconcile and publish hand-curated measurement tables, and screen the literature for new ones."""
