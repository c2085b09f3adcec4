"""Inputs and outputs: snapshot tables, landed and fetched API responses, CSV and HTML files, CSV feed files."""
