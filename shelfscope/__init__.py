"""Marketplace listing analytics on Spark: extract, clean, load and analyse product adverts."""
