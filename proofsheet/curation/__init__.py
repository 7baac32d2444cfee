"""Validation rules, catalogs and reports for the manually edited measurement sheet.

Functions take and return DataFrames with the schemas in ``proofsheet.model``. NaN must already be converted to null,
which all readers in ``proofsheet.sources`` do. The ``scope`` parameter lists extra key columns, such as
``snapshot_id``, that distinguish independent sheets within one set of DataFrames.
"""
