"""The website click log: ingest, sessions and recipe-view reports."""
