"""Selectors, keywords and page extractors, with one module per type of publisher site."""
