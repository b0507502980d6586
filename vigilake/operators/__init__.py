"""DataFrame → DataFrame operators of the silver and gold layers and the reports on them."""
