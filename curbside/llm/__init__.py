"""Training-data preparation: quality rules, deduplication, tokens, redaction, search and packing.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to a folder of tables.
"""
