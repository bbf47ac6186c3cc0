"""reelrank: a movie-rating recommender built on Spark DataFrames and pyspark.ml.

Modules:

- ``sources``   read the rating, catalog and metadata tables and their text forms
- ``functions`` column expressions (split key, dot product, Java-style split)
- ``operators`` DataFrame-to-DataFrame building blocks (splits, scoring, top-k,
  enrichment, evaluation, appends, least-squares half-steps, ALS)
- ``plans``     end-to-end jobs that read a table folder and write result tables
- ``streaming`` Structured Streaming ingest and request serving
"""
