"""Spark jobs that separate signal from background in a wide table of labelled numeric events."""
