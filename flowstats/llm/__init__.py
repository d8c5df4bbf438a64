"""Operators that turn raw text and web pages into language-model training data."""
