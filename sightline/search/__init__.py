"""Exact and approximate similarity search over vectors and text."""
