"""Operators that prepare documents for training language models.

Each module holds one operator over ordinary DataFrames; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this
package.
"""
