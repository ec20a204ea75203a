"""tidings: batch and streaming analytics for multilingual news articles on Spark.

The library turns landing records (JSON, JSON Lines, CSV or numeric-time feeds) into
three zones of Parquet data:

* raw      -- every readable record, partitioned ``year=YYYY/month=MM`` by publication month
* cleaned  -- raw rows with a normalised headline and a sentiment score
* curated  -- quarterly counts and mean sentiment, partitioned ``year=Y/quarter=Q``

Everything is expressed with DataFrame operations so that Catalyst can prune columns,
push filters into the Parquet scans and plan partial aggregation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
