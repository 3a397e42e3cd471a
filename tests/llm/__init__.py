"""Tests for the corpus operators. All texts, pages, URLs and insults used here are synthetic."""
