"""End-to-end jobs: read the landed tables from a folder, run the operators, write sinks.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame (read back from its sink where the job writes one).
"""
