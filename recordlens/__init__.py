"""recordlens: profiling and classification of large person-record tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators plus named jobs that
compose them:

* ``recordlens.functions`` – column expressions (partial dates, ages, bands,
  month tokens, md5 buckets, code points, digit suffixes).
* ``recordlens.sources`` – readers and writers (registry tables, delimited text,
  raw record lines, ranked text reports, metrics logs, split folders).
* ``recordlens.operators`` – grouping, ranking, vocabularies, splits, feature
  encoders.
* ``recordlens.models`` – Naive Bayes as sparse count tables, logistic
  regression on pre-aggregated examples, evaluation.
* ``recordlens.plans`` – the named jobs, each a function of
  ``(spark, folder)`` returning a DataFrame.
* ``recordlens.streaming`` – continuous loading of delivered record lines.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
