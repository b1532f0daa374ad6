"""Utilities for multi-job Spark workflows: snapshots, persisted stages and task sizing."""
