"""Batch jobs. Each takes a SparkSession and an input folder, and returns its result as a DataFrame.

Common options:

``output``
    The folder for the tables and models that a job writes. They must not already exist. If omitted,
    they are written to scratch storage, which lasts for the lifetime of the application.
``strict``
    Fail on invalid input instead of dropping it.
``seed``
    The seed for all random operations.
``k``
    The number of artists in a top-k list.
"""
