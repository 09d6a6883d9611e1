"""Readers and writers for corpora, reports, models and incrementally maintained tables."""
