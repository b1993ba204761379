"""Batch jobs: each reads one version of a store, applies operators and publishes the next version."""
