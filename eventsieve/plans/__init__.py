"""Complete jobs: each takes (spark, base_dir) and returns a DataFrame over the stored tables."""
