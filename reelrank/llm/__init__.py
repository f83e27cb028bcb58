"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Row-wise scoring operators return their
input with columns added; an input column of the same name is replaced, and all others pass
through unchanged. The remaining operators read only the columns they specify.
"""
