"""Transformations from DataFrames to DataFrames. They change no session setting."""
