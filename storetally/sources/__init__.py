"""Sources for the input tables and the paginated analytics and catalog APIs."""
