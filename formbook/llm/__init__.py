"""Operators that turn raw documents into training data for language models.

Nothing else in the library imports this package. Each operator has its own module, and
``queries`` applies them to a folder of input tables.
"""
