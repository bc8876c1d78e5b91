"""Model fitting on Spark: distributed moments with small driver-side solves, and MLlib estimators."""
