"""Writers: store dumps and query results in the standard RDF and SPARQL formats."""
