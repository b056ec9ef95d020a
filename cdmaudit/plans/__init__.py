"""Plans that compose the operators: the release profile, the release comparison and the jobs
that store and reuse them."""
