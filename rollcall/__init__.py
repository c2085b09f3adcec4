"""Roster data engine on Spark: rostering feeds, reports, data-quality findings,
snapshot loading and directory-account plans for many schools in one job."""

__version__ = "0.1.0"
