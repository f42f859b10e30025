"""quadframe: RDF quads as Spark DataFrames, with every store operation a Spark job."""
