"""foliodex: text indexing, keyword search and word statistics on Spark.

Layers, from the bottom up:

* ``functions``: column expressions for splitting and normalizing text.
* ``sources``: table readers with their copy rules, folder readers, the
  stored text format and Parquet storage.
* ``operators``: DataFrame-to-DataFrame building blocks (tokenize, postings,
  ranking, search, statistics, catalogue, change feed, request answering,
  sketches, skew-aware joins).
* ``plans``: one job per query, a function of ``(spark, tables_folder)``.
* ``streaming``: the same work kept up to date by Structured Streaming.

``python -m foliodex list`` shows the jobs.
"""
