"""DataFrame-to-DataFrame transformations. They do not take paths or modify tables."""
