"""Dashboard and analyst reports over the marts: catalogue, sales, customers and baskets."""
