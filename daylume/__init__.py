"""Spark jobs for an archive of daylight spectra, UV, weather and air quality."""

__version__ = "0.1.0"
