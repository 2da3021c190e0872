"""The data jobs of the sell-out lake, each a function of (spark, data folder)."""
