"""DataFrame-in, DataFrame-out operators on quads and bindings."""
