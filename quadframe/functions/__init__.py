"""SPARQL term, value and string functions as built-in Spark column expressions."""
