"""Sentiment, topic, network and trend analytics for forum posts on Apache Spark."""

__version__ = "0.1.0"
