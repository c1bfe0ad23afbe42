"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Nothing else in footfall imports this package.
"""
