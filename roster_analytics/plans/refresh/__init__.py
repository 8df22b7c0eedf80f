"""Pipeline that builds the three published tables from downloaded documents and responses."""
