"""Restartable jobs that read a warehouse, apply the plans and commit the results."""
