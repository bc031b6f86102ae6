"""Statistical models of prices, exchanges and collectors."""
