"""Date, time and text column expressions that use only built-in Spark functions."""
