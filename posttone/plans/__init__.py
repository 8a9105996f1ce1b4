"""Jobs built from operators: ingestion, per-record views, reports, evaluation, tweets, layouts."""
