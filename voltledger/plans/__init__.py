"""Jobs that write data: landing, ingestion, mart builds, reporting, publishing and maintenance.

Every job commits its tables atomically and is safe to rerun after an interruption.
"""
