"""kestrel: retail sales, CDN access-log, text, JSON and topic-relay jobs on Spark.

Every job is written against the DataFrame / SQL API so that Catalyst plans it:
transforms take DataFrames and return DataFrames and do no I/O, so the same
transform serves a batch table and a micro-batch of a stream. The few that run a
small action of their own say so (the row-count check before a broadcast, the
candidate pass of the heavy-hitter report).

Layout:

- ``kestrel.sources``    readers: declared table schemas, text and JSON-lines files,
                         delimited text, archived or live topics, a custom line source.
- ``kestrel.functions``  column expressions: tokens, integer tokens, log fields,
                         time buckets, UTF-8 decoding, message text.
- ``kestrel.operators``  DataFrame-to-DataFrame operators: sales joins and
                         reports, log reports, word counts, validation, routing,
                         people, topic audits, filters, previews and time buckets.
- ``kestrel.streaming``  Structured Streaming jobs: line ingest, word counts per
                         batch and running, the topic relay, streaming reports.
- ``kestrel.plans``      end-to-end jobs of ``(spark, tables_dir)`` over a folder
                         of Parquet tables, one per report; ``python -m kestrel``
                         runs any of them from a shell.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
