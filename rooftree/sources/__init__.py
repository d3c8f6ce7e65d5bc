"""I/O for source tables, the database, job outputs and stored models."""
