"""ovenflow: a Spark-native medallion engine for bakery franchise sales and reviews.

Raw source tables are ingested into bronze, cleaned and enriched into silver under
named data-quality rules, and aggregated into gold marts and dashboard reports.
Every step is a DataFrame function, so the same logic runs in batch, inside
Structured Streaming micro-batches, and in the scheduled refresh job.
"""

__version__ = "0.1.0"
