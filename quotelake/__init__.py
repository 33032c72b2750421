"""quotelake: daily equity-quote snapshots as a partitioned, SQL-ready table, on Spark.

The library turns provider answers into raw snapshot files, refines raw
snapshots into the published table (renamed columns, intraday range and the
price change against the previous stored day), keeps the table's partition
registrations consistent, and offers reports and audits over all of it.
Everything is expressed with the DataFrame, Spark SQL and Structured
Streaming APIs so Catalyst plans the work and Spark distributes it.
"""

__version__ = "0.1.0"
