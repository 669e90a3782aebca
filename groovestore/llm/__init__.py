"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and the query that
applies it to the tables of a folder. Nothing else in the library imports this
package.
"""
