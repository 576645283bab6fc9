"""tidelog: keyed event logs on Spark.

Reads and writes partitioned topics (landed as Parquet, or on a broker),
copies and filters streams, folds changelogs into latest-value tables, joins
each event with the table row in force at that moment, and resumes from saved
positions, as batch replays and as continuous queries.
"""

__version__ = "0.1.0"
