"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and sharding.

Unless documented otherwise, each operator returns every input row with its output columns added. An input column with
the same name as an output column is overwritten; all other columns pass through unchanged, regardless of name. Empty
input produces empty output. Texts are never truncated, regardless of length.
"""
