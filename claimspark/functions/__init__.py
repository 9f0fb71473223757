"""Scalar column expressions: code prefixes, flags, code lists and the grade rule."""
