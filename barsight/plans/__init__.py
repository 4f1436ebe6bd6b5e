"""Analyses and jobs over an input folder."""
