"""Operators that prepare text for language-model training: filters, de-duplication, encoding."""
