"""DataFrame-to-DataFrame steps of the fee attribution."""
