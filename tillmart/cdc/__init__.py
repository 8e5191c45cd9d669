"""Change data capture (CDC) for orders: message decoding, merging, history and audits."""
