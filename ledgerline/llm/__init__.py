"""Operators that prepare training text for language models.

Each module holds one operator; ``jobs`` runs them over the tables of a data
folder. Nothing else in the library imports this package.
"""
