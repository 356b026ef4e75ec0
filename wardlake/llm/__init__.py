"""Operators that turn a web corpus into training data for language models.

The rest of the library does not depend on this package, and only this package runs Python inside Spark tasks.
"""
