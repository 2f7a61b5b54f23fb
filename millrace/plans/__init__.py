"""Batch jobs: operators composed into stages that write their output and report on it."""
