"""Operators that turn crawled pages and documents into training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.
"""
