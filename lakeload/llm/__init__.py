"""Operators for preparing language-model training data: text, tokens, near copies and vectors."""
