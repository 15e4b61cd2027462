"""Operators that prepare text for language-model training: cleaning, de-duplication, scans and mixing.

Every operator takes DataFrames and returns DataFrames. ``jobs`` holds one function per published job over a
data folder. Nothing else in the library imports this subpackage.
"""
