"""Domain-independent utilities for running Spark at scale."""
