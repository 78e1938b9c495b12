"""End-to-end jobs over the ledger, biography and results tables.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Jobs that also write (exports, quarantines, new table versions)
write under the shared folder named by ``spark.checkpoint.dir``.
"""
