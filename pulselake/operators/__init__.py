"""DataFrame transformations of the pipeline."""
