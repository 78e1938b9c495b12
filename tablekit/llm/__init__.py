"""Training-data operators: extraction, tokenising, scoring, de-duplication and sharding.

Each module holds one operator with its general interface, and a job that
applies it to one table of a folder of Parquet tables.
"""
