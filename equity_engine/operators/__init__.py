"""DataFrame-to-DataFrame operators: ingest, features, model, metrics, dashboard views."""
