"""Reusable table operations built from DataFrame calls."""
