"""DataFrame-to-DataFrame transformations. They do not read inputs or write outputs."""
