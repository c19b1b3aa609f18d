"""Whole-table operators over order lines, each a ``DataFrame -> DataFrame`` function."""
