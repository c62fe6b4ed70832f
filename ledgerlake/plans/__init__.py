"""Predefined queries, each a function that takes a SparkSession and the input table directory.

Queries only wire tables to jobs and analyses. Those that write data use a new lake in the
cluster's shared directory and return what they read back from it. Each query whose result can be
specified exactly has an equivalent SQL statement alongside it; see ``statements``.
"""
