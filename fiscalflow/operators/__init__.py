"""DataFrame-to-DataFrame operators of the load: flatten, type, enrich, scope, replace, merge."""
