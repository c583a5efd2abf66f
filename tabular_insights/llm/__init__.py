"""Operators that prepare text for language-model training: filtering, deduplication, formatting and tokenising."""
