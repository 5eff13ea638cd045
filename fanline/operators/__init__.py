"""DataFrame-to-DataFrame steps: rows, routing, inspection, reports."""
