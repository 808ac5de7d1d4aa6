"""Batch jobs: each takes paths, chains operators and models, and publishes to a store."""
