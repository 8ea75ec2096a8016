"""Jobs of (session, data folder): each reads the landing tables and returns a DataFrame."""
