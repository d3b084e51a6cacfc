"""Operators that prepare text, page, chat and vector tables as training data."""
