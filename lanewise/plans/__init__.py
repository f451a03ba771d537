"""Batch jobs and reports, organized by subject area.

Each module contains DataFrame transformations and, for each job, an entry point
``run_<job>(spark, data_dir)`` that applies them to the tables in a directory. A ``<job>.sql`` file
next to the module is an unoptimized reference implementation; the tests compare the two results.
"""
