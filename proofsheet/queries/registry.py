"""Registry of all built-in queries, keyed by name."""

import inspect

from proofsheet.queries import (
    audit,
    cataloguing,
    identifiers,
    intake,
    reconciliation,
    review,
    updates,
)

QUERIES = {
    name: query
    for module in (
        audit,
        reconciliation,
        cataloguing,
        intake,
        identifiers,
        review,
        updates,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}
