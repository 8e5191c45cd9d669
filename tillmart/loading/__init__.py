"""Load incoming rows into the shop tables idempotently, enforcing table constraints."""
