"""Build inputs for language and vision models from tables."""
