"""Batch jobs that combine sources and operators and write their results. All can be rerun after a failure."""
