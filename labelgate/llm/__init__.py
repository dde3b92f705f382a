"""Preparation of language-model training data: scoring, search, packing, tokens, copies, secrets, quality and shards.

Every module takes and returns DataFrames.  ``queries`` applies each operator to
the tables of a folder.
"""
