"""twinseek: record linkage and de-duplication as Apache Spark DataFrame jobs.

Layers, from small to large:

* ``functions``  column expressions and kernels (text keys, string similarity, Double Metaphone);
* ``operators``  DataFrame -> DataFrame building blocks (profiling, keys, blocking, comparisons,
  the match model, clusters, submitted-record checks, set-similarity joins);
* ``plans``      jobs over a folder of input tables, each ``job(spark, folder) -> DataFrame``;
* ``streaming``  Structured Streaming jobs over submitted records;
* ``sources``    Parquet and JDBC inputs, Parquet/CSV/table/model outputs.
"""
