"""Revenue, receivables, treatment costs and incremental billing updates from the change feed."""
