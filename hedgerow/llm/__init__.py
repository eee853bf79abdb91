"""Text corpus preparation for language model training: extraction, cleaning, deduplication, tokenization and sharding.

The rest of the library does not depend on this package.
"""
