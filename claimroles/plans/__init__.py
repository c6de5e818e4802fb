"""Batch jobs: load, delta merge, audit packs and the end-to-end migration run."""
