"""Matchloom builds a dimensional warehouse from scraped football results using Spark."""

__version__ = "0.1.0"
