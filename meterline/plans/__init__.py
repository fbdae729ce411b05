"""Whole jobs: the mart build and the jobs over a data folder."""
