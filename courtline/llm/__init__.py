"""Preparation of text corpora for language models: de-duplication, filtering, fingerprints, tokens.

Every operator takes and returns DataFrames.  ``queries`` applies each one to
the tables under a root folder.
"""
