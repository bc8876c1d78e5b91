"""sondeo: survey-household poverty modelling and author-post text analytics on Spark.

Modules:
  sources    typed readers and ingest jobs for the household and post tables
  functions  column expressions (text folding, tokens, labels, normal CDF)
  operators  DataFrame operators (preparation, exact seeded sampling, encoding,
             profiling, metrics, text counts and weights, ranking)
  models     model fitting on Spark (distributed moments, MLlib estimators)
  plans      end-to-end jobs built from the operators
  streaming  Structured Streaming versions of the scoring and word-count jobs
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
