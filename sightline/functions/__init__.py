"""Reusable row-level column expressions that don't require a shuffle."""
