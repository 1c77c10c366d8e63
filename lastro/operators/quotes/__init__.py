"""Operators for loading, validating and analyzing price series."""
