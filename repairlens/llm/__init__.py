"""Text corpus preparation for language model training: extraction, filtering and tokenisation.

Nothing else in the library depends on this package.
"""
