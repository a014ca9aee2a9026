"""Multi-step jobs and the per-query job functions."""
