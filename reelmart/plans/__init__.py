"""Batch jobs that set up, load and maintain a warehouse."""
