"""Tables updated incrementally by Structured Streaming.

Sessions can arrive weeks late and none may be dropped, so no stream uses a watermark. Station state
does not grow over time and is kept in Spark's state store. Where state would be as large as the
full history, the result table itself serves as the state: it is partitioned by day, and each batch
reads and rewrites only the affected partitions.
"""
