"""DataFrame transformations for the load and read paths, and the distributed primitives they build on."""
