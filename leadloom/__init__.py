"""Leadloom: Spark jobs that turn search results and crawled pages into a tracked ledger of company leads."""

__version__ = "0.1.0"
