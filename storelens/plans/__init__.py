"""The star model and the jobs that run over it."""
