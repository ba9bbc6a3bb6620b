"""DataFrame-to-DataFrame cohort operators."""
