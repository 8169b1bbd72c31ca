"""Operators for preparing language-model training text.

Each module holds one operator over a DataFrame of texts (or page addresses);
``queries`` applies them to the standard tables.
"""
