"""The jobs' plans: enrichment, season distribution, slumps, training tables,
forecast and ingest.  Each is a chain of DataFrame-to-DataFrame functions."""
