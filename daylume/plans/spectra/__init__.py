"""Queries on individual spectra: parsing, integration, weighting and export."""
