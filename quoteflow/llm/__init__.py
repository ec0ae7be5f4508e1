"""Operators that turn a text corpus into language-model training data, one module each."""
