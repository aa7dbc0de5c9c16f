"""Structured Streaming versions of the coverage, ad media and deal merge tables."""
