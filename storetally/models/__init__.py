"""Statistical models of visits, products and campaigns, fitted from aggregates or with MLlib."""
