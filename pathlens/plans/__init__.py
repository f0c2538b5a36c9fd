"""Runnable jobs: each reads the inputs from a folder and returns one result."""
