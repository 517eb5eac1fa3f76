"""Query entry points. Each takes a SparkSession and a snapshot folder and returns a DataFrame.

Reports are read-only. Jobs and streams run on a branch of the snapshot in the shared folder, so
they preview the results of a run without modifying the snapshot.
"""
