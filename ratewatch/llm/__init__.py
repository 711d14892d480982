"""Operators that prepare text for language-model training: cleaning, de-duplication, scoring,
formatting, archives and mixing. Nothing else in the library imports this package."""
