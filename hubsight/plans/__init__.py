"""Whole jobs over a data folder and the resumable batch run."""
