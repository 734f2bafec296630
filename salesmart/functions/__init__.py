"""Scalar and aggregate column expressions: cell parsers, calendar parts and measures."""
