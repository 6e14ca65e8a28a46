"""Operators that prepare text and vectors for training language models.

Each module holds one operator as plain functions of DataFrames; ``jobs``
binds them to a folder of tables.  Nothing else in the library needs this
package.
"""
