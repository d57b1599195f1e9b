"""The named jobs, each a function of (spark, root) returning a DataFrame."""
