"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Its operators treat null text as empty and
never truncate their input. Operators that add columns overwrite any existing column of the same
name and pass all other columns through.
"""
