"""DataFrame-to-DataFrame building blocks: filters, reductions, merges, audits, checks."""
