"""Billing rules as DataFrame transformations. Nothing in this package modifies a table."""
