"""Models built on the warehouse: song and artist graphs, predictions and outlier detection."""
