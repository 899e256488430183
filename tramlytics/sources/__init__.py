"""Typed table loading and the versioned table store used by write jobs."""
