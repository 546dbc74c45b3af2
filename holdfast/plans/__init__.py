"""Jobs over a folder of stored tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
tables it needs from ``tables_dir`` and returns its result as a DataFrame.
Jobs whose purpose includes publishing something (a snapshot, a new log
version, a quarantine) write it under the shared storage root first.
"""
