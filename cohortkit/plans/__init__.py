"""Whole queries assembled from the operators, each planned as one Spark job."""
