"""Operators for preparing language-model training data: search, archives, packing,
filtering, fingerprints, near-duplicates, mixing, language identification, page text and
licence scans. Every operator takes and returns DataFrames; `queries` applies each one to
the stored tables with production parameters.
"""
