"""Readers: RDF line files, Turtle and RDF/XML documents, and corpus import."""
