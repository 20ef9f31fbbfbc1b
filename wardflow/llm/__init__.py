"""Corpus preparation for language-model training: de-duplication, filtering, counting, mixing and sharding.

Every operator takes and returns DataFrames and lives in a module of its own. Operators that read
``text`` treat a null text as an empty one and keep to the columns that they name, so tables may
carry any other columns.
"""
