"""I/O for the raw inputs and for the tables and files that the jobs persist."""
