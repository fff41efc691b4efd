"""Readers and writers: Parquet tables, CSV with exact round trips, the parser of
delivered delimited files, and the shared work folder for written results."""
