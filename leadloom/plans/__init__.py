"""Restartable batch jobs: each takes storage paths, composes operators and publishes its result."""
