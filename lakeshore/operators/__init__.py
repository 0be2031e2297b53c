"""DataFrame-to-DataFrame operators: row changes, merges, change feeds, set
operations, nested reshaping and data-quality rules."""
