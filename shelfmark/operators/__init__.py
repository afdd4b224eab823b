"""DataFrame operators: filters, aggregates, similarities, top-k, changes, models."""
