"""posttone: opinion in short social posts, measured with Apache Spark.

Raw JSON post messages are parsed and checked, deduplicated by first
arrival, cleaned, tokenized, scored against a replaceable lexicon and
labelled; the stored posts feed reports, evaluation against hand labels, a
learned classifier and streaming dashboards.  The same DataFrame functions
serve batch tables and Structured Streaming micro-batches.

Packages: ``functions`` (column functions), ``operators`` (DataFrame
operators), ``sources`` (inputs, sinks and stores), ``plans`` (jobs built
from operators, with reference SQL), ``streaming`` and ``ml``.  Runnable
jobs of ``(spark, data_dir)`` are in :mod:`posttone.jobs` and
:mod:`posttone.streaming.jobs`.
"""
