"""Readers for the daily tables, the feature dictionary, allow-lists and LIBSVM files."""
