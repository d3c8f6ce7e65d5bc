"""Batch jobs. Each takes a session and the folder of source tables, and returns a DataFrame.

Jobs that store tables also take a ``target`` folder. A module named ``*_sql`` states the results
of its neighbour in plain DuckDB SQL; the tests hold the two against each other.
"""
