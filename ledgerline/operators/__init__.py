"""DataFrame operators: row positions, batching, conforming joins and filters, delivery with a ledger."""
