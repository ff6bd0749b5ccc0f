"""Operators that turn raw text into training data for language models. See this package's README.md for a list."""
