"""Input tables, the post topic as source and sink, JSON Lines, JDBC and keyed parquet stores."""
