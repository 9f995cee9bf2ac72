"""Analytics on the enriched fact table: trends, stores, products, customers and baskets."""
