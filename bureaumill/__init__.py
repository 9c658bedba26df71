"""Parse fixed-width consumer credit reports into tables and analyze them with Spark."""
