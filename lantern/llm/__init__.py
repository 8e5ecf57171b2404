"""Operators that turn a raw web crawl into language-model training data."""
