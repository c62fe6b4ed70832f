"""Prepare a text corpus for language model training.

Nothing else in the library depends on this subpackage. Its operators read only the columns they
require, so inputs may contain additional columns.
"""
