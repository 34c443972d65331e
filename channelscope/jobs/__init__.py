"""End-to-end jobs that read inputs and write result tables.

Each takes a SparkSession, an input directory and an optional ``output_dir``, writes its tables under
that path, and returns its main result as stored. If ``output_dir`` is omitted, the job uses a new path
in the shared checkpoint directory.
"""
