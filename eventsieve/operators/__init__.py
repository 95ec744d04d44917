"""DataFrame -> DataFrame building blocks: parsing, gates, routing, windows, history, lag, metrics."""
