"""Credit default models on Spark: cross-validated gradient-boosted trees, scoring and explanations."""
